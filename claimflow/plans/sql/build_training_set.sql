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
features AS (
  SELECT * FROM (SELECT policy_number, policy_state, policy_csl, policy_deductible, policy_annual_premium, umbrella_limit, insured_zip, insured_sex, insured_education_level, insured_occupation, insured_hobbies, insured_relationship, capital_gains, capital_loss, incident_type, collision_type, incident_severity, authorities_contacted, incident_state, incident_city, incident_location, incident_hour_of_the_day, number_of_vehicles_involved, property_damage, bodily_injuries, witnesses, police_report_available, total_claim_amount, injury_claim, property_claim, vehicle_claim, auto_make, auto_model, auto_year, CASE WHEN dayofweek(incident_date) IN (0, 6) THEN 1 ELSE 0 END AS incident_weekend_flag, CAST(trunc((12 * (year(incident_date) - year(policy_bind_date)) + month(incident_date) - month(policy_bind_date) + CASE WHEN day(incident_date) = day(policy_bind_date) OR (incident_date = last_day(incident_date) AND policy_bind_date = last_day(policy_bind_date)) THEN 0 ELSE (day(incident_date) - day(policy_bind_date)) / 31.0 END)) AS INTEGER) AS months_as_customer, CAST(trunc((12 * (year(incident_date) - year(date_of_birth)) + month(incident_date) - month(date_of_birth) + CASE WHEN day(incident_date) = day(date_of_birth) OR (incident_date = last_day(incident_date) AND date_of_birth = last_day(date_of_birth)) THEN 0 ELSE (day(incident_date) - day(date_of_birth)) / 31.0 END) / 12) AS INTEGER) AS age FROM silver)
  WHERE policy_number IS NOT NULL AND policy_state IS NOT NULL AND policy_csl IS NOT NULL AND policy_deductible IS NOT NULL AND policy_annual_premium IS NOT NULL AND umbrella_limit IS NOT NULL AND insured_zip IS NOT NULL AND insured_sex IS NOT NULL AND insured_education_level IS NOT NULL AND insured_occupation IS NOT NULL AND insured_hobbies IS NOT NULL AND insured_relationship IS NOT NULL AND capital_gains IS NOT NULL AND capital_loss IS NOT NULL AND incident_type IS NOT NULL AND collision_type IS NOT NULL AND incident_severity IS NOT NULL AND authorities_contacted IS NOT NULL AND incident_state IS NOT NULL AND incident_city IS NOT NULL AND incident_location IS NOT NULL AND incident_hour_of_the_day IS NOT NULL AND number_of_vehicles_involved IS NOT NULL AND property_damage IS NOT NULL AND bodily_injuries IS NOT NULL AND witnesses IS NOT NULL AND police_report_available IS NOT NULL AND total_claim_amount IS NOT NULL AND injury_claim IS NOT NULL AND property_claim IS NOT NULL AND vehicle_claim IS NOT NULL AND auto_make IS NOT NULL AND auto_model IS NOT NULL AND auto_year IS NOT NULL AND incident_weekend_flag IS NOT NULL AND months_as_customer IS NOT NULL AND age IS NOT NULL AND NOT isnan(policy_annual_premium)
),
response AS (
  SELECT CASE WHEN regexp_matches(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS policy_number, CASE WHEN regexp_matches(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS injury_claim, CASE WHEN regexp_matches(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS property_claim, CASE WHEN regexp_matches(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS vehicle_claim, CASE WHEN fraud_reported = 'Y' THEN 1 ELSE 0 END AS fraud_reported FROM fraud_labels
),
train AS (
  SELECT * FROM (SELECT r.policy_number, r.injury_claim, r.property_claim, r.vehicle_claim, r.fraud_reported, f.policy_state, f.policy_csl, f.policy_deductible, f.policy_annual_premium, f.umbrella_limit, f.insured_zip, f.insured_sex, f.insured_education_level, f.insured_occupation, f.insured_hobbies, f.insured_relationship, f.capital_gains, f.capital_loss, f.incident_type, f.collision_type, f.incident_severity, f.authorities_contacted, f.incident_state, f.incident_city, f.incident_location, f.incident_hour_of_the_day, f.number_of_vehicles_involved, f.property_damage, f.bodily_injuries, f.witnesses, f.police_report_available, f.total_claim_amount, f.auto_make, f.auto_model, f.auto_year, f.incident_weekend_flag, f.months_as_customer, f.age FROM response r JOIN features f ON r.policy_number = f.policy_number AND r.injury_claim = f.injury_claim AND r.property_claim = f.property_claim AND r.vehicle_claim = f.vehicle_claim)
  WHERE policy_number IS NOT NULL AND injury_claim IS NOT NULL AND property_claim IS NOT NULL AND vehicle_claim IS NOT NULL AND fraud_reported IS NOT NULL AND policy_state IS NOT NULL AND policy_csl IS NOT NULL AND policy_deductible IS NOT NULL AND policy_annual_premium IS NOT NULL AND umbrella_limit IS NOT NULL AND insured_zip IS NOT NULL AND insured_sex IS NOT NULL AND insured_education_level IS NOT NULL AND insured_occupation IS NOT NULL AND insured_hobbies IS NOT NULL AND insured_relationship IS NOT NULL AND capital_gains IS NOT NULL AND capital_loss IS NOT NULL AND incident_type IS NOT NULL AND collision_type IS NOT NULL AND incident_severity IS NOT NULL AND authorities_contacted IS NOT NULL AND incident_state IS NOT NULL AND incident_city IS NOT NULL AND incident_location IS NOT NULL AND incident_hour_of_the_day IS NOT NULL AND number_of_vehicles_involved IS NOT NULL AND property_damage IS NOT NULL AND bodily_injuries IS NOT NULL AND witnesses IS NOT NULL AND police_report_available IS NOT NULL AND total_claim_amount IS NOT NULL AND auto_make IS NOT NULL AND auto_model IS NOT NULL AND auto_year IS NOT NULL AND incident_weekend_flag IS NOT NULL AND months_as_customer IS NOT NULL AND age IS NOT NULL AND NOT isnan(policy_annual_premium)
)
SELECT * FROM train
