SELECT source_file, line_no, CASE WHEN regexp_matches(date_of_birth, '^(\d{1,2})/(\d{1,2})/(\d{2})$') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN CAST(regexp_extract(date_of_birth, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) < 30 THEN CAST(regexp_extract(date_of_birth, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 2000 ELSE CAST(regexp_extract(date_of_birth, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 1900 END, CAST(regexp_extract(date_of_birth, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2) AS INTEGER), CAST(regexp_extract(date_of_birth, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE) END AS date_of_birth, CASE WHEN regexp_matches(policy_bind_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN CAST(regexp_extract(policy_bind_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) < 30 THEN CAST(regexp_extract(policy_bind_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 2000 ELSE CAST(regexp_extract(policy_bind_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 1900 END, CAST(regexp_extract(policy_bind_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2) AS INTEGER), CAST(regexp_extract(policy_bind_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE) END AS policy_bind_date, CASE WHEN regexp_matches(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) < 30 THEN CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 2000 ELSE CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 1900 END, CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2) AS INTEGER), CAST(regexp_extract(incident_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE) END AS incident_date FROM claim_records
