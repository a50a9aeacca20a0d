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
)
SELECT 'valid_policy_number' AS rule_name, 'drop' AS action, count(*) AS checked_rows, count(*) FILTER (WHERE policy_number IS NULL) AS failed_rows FROM typed
UNION ALL
SELECT 'valid_policy_report', 'keep', count(*), count(*) FILTER (WHERE police_report_available IS NULL OR police_report_available NOT IN ('YES', 'NO')) FROM typed
