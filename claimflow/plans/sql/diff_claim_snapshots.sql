WITH typed AS (
  SELECT source_file, arrived_at, line_no,
    CASE WHEN regexp_matches(date_of_birth, '^(\d{1,2})/(\d{1,2})/(\d{2})$') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN CAST(regexp_extract(date_of_birth, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) < 30 THEN CAST(regexp_extract(date_of_birth, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 2000 ELSE CAST(regexp_extract(date_of_birth, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 1900 END, CAST(regexp_extract(date_of_birth, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2) AS INTEGER), CAST(regexp_extract(date_of_birth, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE) END AS date_of_birth,
    CASE WHEN regexp_matches(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS policy_number,
    CASE WHEN regexp_matches(policy_bind_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN CAST(regexp_extract(policy_bind_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) < 30 THEN CAST(regexp_extract(policy_bind_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 2000 ELSE CAST(regexp_extract(policy_bind_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 1900 END, CAST(regexp_extract(policy_bind_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2) AS INTEGER), CAST(regexp_extract(policy_bind_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE) END AS policy_bind_date,
    policy_state AS policy_state,
    policy_csl AS policy_csl,
    policy_deductible AS policy_deductible,
    CASE WHEN regexp_matches(policy_annual_premium, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(policy_annual_premium, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || regexp_extract(policy_annual_premium, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2) AS DOUBLE) END AS policy_annual_premium,
    CASE WHEN regexp_matches(umbrella_limit, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(umbrella_limit, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(umbrella_limit, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS umbrella_limit,
    CASE WHEN regexp_matches(insured_zip, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(insured_zip, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(insured_zip, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS insured_zip,
    insured_sex AS insured_sex,
    insured_education_level AS insured_education_level,
    insured_occupation AS insured_occupation,
    insured_hobbies AS insured_hobbies,
    insured_relationship AS insured_relationship,
    CASE WHEN regexp_matches(capital_gains, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(capital_gains, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(capital_gains, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS capital_gains,
    CASE WHEN regexp_matches(capital_loss, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(capital_loss, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(capital_loss, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS capital_loss,
    CASE WHEN regexp_matches(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) < 30 THEN CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 2000 ELSE CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 1900 END, CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2) AS INTEGER), CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE) END AS incident_date,
    incident_type AS incident_type,
    collision_type AS collision_type,
    incident_severity AS incident_severity,
    authorities_contacted AS authorities_contacted,
    incident_state AS incident_state,
    incident_city AS incident_city,
    incident_location AS incident_location,
    CASE WHEN regexp_matches(incident_hour_of_the_day, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(incident_hour_of_the_day, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(incident_hour_of_the_day, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS incident_hour_of_the_day,
    CASE WHEN regexp_matches(number_of_vehicles_involved, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(number_of_vehicles_involved, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(number_of_vehicles_involved, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS number_of_vehicles_involved,
    property_damage AS property_damage,
    CASE WHEN regexp_matches(bodily_injuries, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(bodily_injuries, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(bodily_injuries, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS bodily_injuries,
    CASE WHEN regexp_matches(witnesses, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(witnesses, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(witnesses, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS witnesses,
    police_report_available AS police_report_available,
    CASE WHEN regexp_matches(total_claim_amount, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(total_claim_amount, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(total_claim_amount, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS total_claim_amount,
    CASE WHEN regexp_matches(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS injury_claim,
    CASE WHEN regexp_matches(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS property_claim,
    CASE WHEN regexp_matches(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS vehicle_claim,
    auto_make AS auto_make,
    auto_model AS auto_model,
    CASE WHEN regexp_matches(auto_year, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(auto_year, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(auto_year, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS auto_year
  FROM claim_records
),
silver AS (
  SELECT date_of_birth, policy_number, policy_bind_date, policy_state, policy_csl, policy_deductible, policy_annual_premium, umbrella_limit, insured_zip, insured_sex, insured_education_level, insured_occupation, insured_hobbies, insured_relationship, capital_gains, capital_loss, incident_date, incident_type, collision_type, incident_severity, authorities_contacted, incident_state, incident_city, incident_location, incident_hour_of_the_day, number_of_vehicles_involved, property_damage, bodily_injuries, witnesses, police_report_available, total_claim_amount, injury_claim, property_claim, vehicle_claim, auto_make, auto_model, auto_year FROM (SELECT *, row_number() OVER (PARTITION BY policy_number, injury_claim, property_claim, vehicle_claim ORDER BY arrived_at DESC, source_file DESC, line_no DESC) AS rn FROM typed) WHERE rn = 1
),
before_typed AS (SELECT * FROM typed WHERE arrived_at < TIMESTAMPTZ '2026-02-15 00:00:00+00'),
before AS (
  SELECT date_of_birth, policy_number, policy_bind_date, policy_state, policy_csl, policy_deductible, policy_annual_premium, umbrella_limit, insured_zip, insured_sex, insured_education_level, insured_occupation, insured_hobbies, insured_relationship, capital_gains, capital_loss, incident_date, incident_type, collision_type, incident_severity, authorities_contacted, incident_state, incident_city, incident_location, incident_hour_of_the_day, number_of_vehicles_involved, property_damage, bodily_injuries, witnesses, police_report_available, total_claim_amount, injury_claim, property_claim, vehicle_claim, auto_make, auto_model, auto_year FROM (SELECT *, row_number() OVER (PARTITION BY policy_number, injury_claim, property_claim, vehicle_claim ORDER BY arrived_at DESC, source_file DESC, line_no DESC) AS rn FROM before_typed) WHERE rn = 1
)
SELECT a.*, 'insert' AS _change_type FROM silver a WHERE NOT EXISTS (SELECT 1 FROM before b WHERE b.policy_number IS NOT DISTINCT FROM a.policy_number AND b.injury_claim IS NOT DISTINCT FROM a.injury_claim AND b.property_claim IS NOT DISTINCT FROM a.property_claim AND b.vehicle_claim IS NOT DISTINCT FROM a.vehicle_claim)
UNION ALL
SELECT b.*, 'delete' FROM before b WHERE NOT EXISTS (SELECT 1 FROM silver a WHERE b.policy_number IS NOT DISTINCT FROM a.policy_number AND b.injury_claim IS NOT DISTINCT FROM a.injury_claim AND b.property_claim IS NOT DISTINCT FROM a.property_claim AND b.vehicle_claim IS NOT DISTINCT FROM a.vehicle_claim)
UNION ALL
SELECT b.*, 'update_preimage' FROM before b JOIN silver a ON b.policy_number IS NOT DISTINCT FROM a.policy_number AND b.injury_claim IS NOT DISTINCT FROM a.injury_claim AND b.property_claim IS NOT DISTINCT FROM a.property_claim AND b.vehicle_claim IS NOT DISTINCT FROM a.vehicle_claim WHERE b.date_of_birth IS DISTINCT FROM a.date_of_birth OR b.policy_bind_date IS DISTINCT FROM a.policy_bind_date OR b.policy_state IS DISTINCT FROM a.policy_state OR b.policy_csl IS DISTINCT FROM a.policy_csl OR b.policy_deductible IS DISTINCT FROM a.policy_deductible OR b.policy_annual_premium IS DISTINCT FROM a.policy_annual_premium OR b.umbrella_limit IS DISTINCT FROM a.umbrella_limit OR b.insured_zip IS DISTINCT FROM a.insured_zip OR b.insured_sex IS DISTINCT FROM a.insured_sex OR b.insured_education_level IS DISTINCT FROM a.insured_education_level OR b.insured_occupation IS DISTINCT FROM a.insured_occupation OR b.insured_hobbies IS DISTINCT FROM a.insured_hobbies OR b.insured_relationship IS DISTINCT FROM a.insured_relationship OR b.capital_gains IS DISTINCT FROM a.capital_gains OR b.capital_loss IS DISTINCT FROM a.capital_loss OR b.incident_date IS DISTINCT FROM a.incident_date OR b.incident_type IS DISTINCT FROM a.incident_type OR b.collision_type IS DISTINCT FROM a.collision_type OR b.incident_severity IS DISTINCT FROM a.incident_severity OR b.authorities_contacted IS DISTINCT FROM a.authorities_contacted OR b.incident_state IS DISTINCT FROM a.incident_state OR b.incident_city IS DISTINCT FROM a.incident_city OR b.incident_location IS DISTINCT FROM a.incident_location OR b.incident_hour_of_the_day IS DISTINCT FROM a.incident_hour_of_the_day OR b.number_of_vehicles_involved IS DISTINCT FROM a.number_of_vehicles_involved OR b.property_damage IS DISTINCT FROM a.property_damage OR b.bodily_injuries IS DISTINCT FROM a.bodily_injuries OR b.witnesses IS DISTINCT FROM a.witnesses OR b.police_report_available IS DISTINCT FROM a.police_report_available OR b.total_claim_amount IS DISTINCT FROM a.total_claim_amount OR b.auto_make IS DISTINCT FROM a.auto_make OR b.auto_model IS DISTINCT FROM a.auto_model OR b.auto_year IS DISTINCT FROM a.auto_year
UNION ALL
SELECT a.*, 'update_postimage' FROM before b JOIN silver a ON b.policy_number IS NOT DISTINCT FROM a.policy_number AND b.injury_claim IS NOT DISTINCT FROM a.injury_claim AND b.property_claim IS NOT DISTINCT FROM a.property_claim AND b.vehicle_claim IS NOT DISTINCT FROM a.vehicle_claim WHERE b.date_of_birth IS DISTINCT FROM a.date_of_birth OR b.policy_bind_date IS DISTINCT FROM a.policy_bind_date OR b.policy_state IS DISTINCT FROM a.policy_state OR b.policy_csl IS DISTINCT FROM a.policy_csl OR b.policy_deductible IS DISTINCT FROM a.policy_deductible OR b.policy_annual_premium IS DISTINCT FROM a.policy_annual_premium OR b.umbrella_limit IS DISTINCT FROM a.umbrella_limit OR b.insured_zip IS DISTINCT FROM a.insured_zip OR b.insured_sex IS DISTINCT FROM a.insured_sex OR b.insured_education_level IS DISTINCT FROM a.insured_education_level OR b.insured_occupation IS DISTINCT FROM a.insured_occupation OR b.insured_hobbies IS DISTINCT FROM a.insured_hobbies OR b.insured_relationship IS DISTINCT FROM a.insured_relationship OR b.capital_gains IS DISTINCT FROM a.capital_gains OR b.capital_loss IS DISTINCT FROM a.capital_loss OR b.incident_date IS DISTINCT FROM a.incident_date OR b.incident_type IS DISTINCT FROM a.incident_type OR b.collision_type IS DISTINCT FROM a.collision_type OR b.incident_severity IS DISTINCT FROM a.incident_severity OR b.authorities_contacted IS DISTINCT FROM a.authorities_contacted OR b.incident_state IS DISTINCT FROM a.incident_state OR b.incident_city IS DISTINCT FROM a.incident_city OR b.incident_location IS DISTINCT FROM a.incident_location OR b.incident_hour_of_the_day IS DISTINCT FROM a.incident_hour_of_the_day OR b.number_of_vehicles_involved IS DISTINCT FROM a.number_of_vehicles_involved OR b.property_damage IS DISTINCT FROM a.property_damage OR b.bodily_injuries IS DISTINCT FROM a.bodily_injuries OR b.witnesses IS DISTINCT FROM a.witnesses OR b.police_report_available IS DISTINCT FROM a.police_report_available OR b.total_claim_amount IS DISTINCT FROM a.total_claim_amount OR b.auto_make IS DISTINCT FROM a.auto_make OR b.auto_model IS DISTINCT FROM a.auto_model OR b.auto_year IS DISTINCT FROM a.auto_year
