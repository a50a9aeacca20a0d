WITH RECURSIVE typed AS (
  SELECT source_file, arrived_at, line_no,
    CASE WHEN regexp_matches(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(policy_number, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS policy_number,
    CASE WHEN regexp_matches(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(injury_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS injury_claim,
    CASE WHEN regexp_matches(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(property_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS property_claim,
    CASE WHEN regexp_matches(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 1) || coalesce(nullif(regexp_extract(regexp_extract(vehicle_claim, '^\s*([+-]?)(\d+\.?\d*|\.\d+)\s*$', 2), '^(\d*)', 1), ''), '0') AS INTEGER) END AS vehicle_claim,
    CASE WHEN regexp_matches(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) < 30 THEN CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 2000 ELSE CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 1900 END, CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2) AS INTEGER), CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE) END AS incident_date,
    incident_location AS incident_location
  FROM claim_records
),
checked AS (SELECT * FROM typed WHERE policy_number IS NOT NULL),
current_claims AS (
  SELECT * FROM checked
  QUALIFY row_number() OVER (PARTITION BY policy_number, injury_claim, property_claim, vehicle_claim ORDER BY arrived_at DESC, source_file DESC, line_no DESC) = 1
),
accidents AS (
  SELECT policy_number, incident_date, incident_location, count(*) AS n FROM current_claims
  WHERE incident_date IS NOT NULL AND regexp_matches(incident_location, '[\p{L}\p{N}]') GROUP BY ALL
),
linked AS (SELECT *, count(*) OVER (PARTITION BY incident_date, incident_location) AS policies FROM accidents),
links AS (
  SELECT DISTINCT a.policy_number AS a, b.policy_number AS b
  FROM linked a JOIN linked b USING (incident_date, incident_location) WHERE a.policies > 1
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
rings AS (SELECT a AS policy_number, min(b) AS ring_id, count(*) AS ring_policies FROM reached GROUP BY a),
shared AS (SELECT policy_number, CAST(sum(n) AS BIGINT) AS shared_claims FROM linked WHERE policies > 1 GROUP BY policy_number),
policies AS (SELECT policy_number, count(*) AS claim_count FROM current_claims GROUP BY policy_number)
SELECT policy_number, coalesce(ring_id, policy_number) AS ring_id, coalesce(ring_policies, 1) AS ring_policies, claim_count, coalesce(shared_claims, 0) AS shared_claims
FROM policies LEFT JOIN rings USING (policy_number) LEFT JOIN shared USING (policy_number)
