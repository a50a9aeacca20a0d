WITH response AS (
  SELECT CASE WHEN regexp_matches(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS policy_number, CASE WHEN regexp_matches(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS injury_claim, CASE WHEN regexp_matches(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS property_claim, CASE WHEN regexp_matches(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS vehicle_claim, CASE WHEN fraud_reported = 'Y' THEN 1 ELSE 0 END AS fraud_reported FROM fraud_labels
)
SELECT * FROM response
