WITH current_state AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number, injury_claim, property_claim, vehicle_claim ORDER BY _commit_version DESC) AS rn
  FROM claim_changes WHERE _change_type <> 'update_preimage') WHERE rn = 1 AND _change_type <> 'delete'
)
SELECT incident_city, CAST(sum(total_claim_amount) AS BIGINT) AS claim_amount FROM current_state GROUP BY incident_city
