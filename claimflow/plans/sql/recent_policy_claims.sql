WITH typed AS (
  SELECT source_file, arrived_at, line_no,
    CASE WHEN regexp_matches(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS policy_number,
    CASE WHEN regexp_matches(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS injury_claim,
    CASE WHEN regexp_matches(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS property_claim,
    CASE WHEN regexp_matches(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS vehicle_claim,
    CASE WHEN regexp_matches(total_claim_amount, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(total_claim_amount, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(total_claim_amount, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS total_claim_amount
  FROM claim_records
),
checked AS (SELECT * FROM typed WHERE policy_number IS NOT NULL),
firsts AS (
  SELECT * FROM checked
  QUALIFY row_number() OVER (PARTITION BY policy_number, injury_claim, property_claim, vehicle_claim ORDER BY arrived_at, source_file, line_no) = 1
)
SELECT a.policy_number, a.injury_claim, a.property_claim, a.vehicle_claim, a.arrived_at AS first_arrived,
  count(*) FILTER (b.arrived_at >= a.arrived_at - INTERVAL 720 HOUR) AS recent_claims,
  CAST(coalesce(sum(b.total_claim_amount) FILTER (b.arrived_at >= a.arrived_at - INTERVAL 720 HOUR), 0) AS BIGINT) AS recent_amount,
  max(b.arrived_at) AS previous_arrived
FROM firsts a LEFT JOIN firsts b ON a.policy_number = b.policy_number AND b.arrived_at < a.arrived_at
GROUP BY ALL
