WITH current_state AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number, injury_claim, property_claim, vehicle_claim ORDER BY _commit_version DESC) AS rn
  FROM claim_changes WHERE _change_type <> 'update_preimage') WHERE rn = 1 AND _change_type <> 'delete'
)
SELECT date_of_birth, policy_number, policy_bind_date, policy_state, policy_csl, policy_deductible, policy_annual_premium, umbrella_limit, insured_zip, insured_sex, insured_education_level, insured_occupation, insured_hobbies, insured_relationship, capital_gains, capital_loss, incident_date, incident_type, collision_type, incident_severity, authorities_contacted, incident_state, incident_city, incident_location, incident_hour_of_the_day, number_of_vehicles_involved, property_damage, bodily_injuries, witnesses, police_report_available, total_claim_amount, injury_claim, property_claim, vehicle_claim, auto_make, auto_model, auto_year, _commit_version FROM current_state
