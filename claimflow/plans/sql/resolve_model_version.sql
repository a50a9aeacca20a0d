WITH names AS (SELECT DISTINCT model_name FROM model_versions),
aliases AS (SELECT * FROM (VALUES ('champion'), ('challenger'), (NULL)) t(requested_alias)),
highest AS (SELECT model_name, max(version) AS version FROM model_versions GROUP BY model_name)
SELECT n.model_name, a.requested_alias, coalesce(m.version, h.version) AS version, v.artifact_path
FROM names n CROSS JOIN aliases a JOIN highest h ON h.model_name = n.model_name
LEFT JOIN model_versions m ON m.model_name = n.model_name AND list_contains(m.aliases, a.requested_alias)
JOIN model_versions v ON v.model_name = n.model_name AND v.version = coalesce(m.version, h.version)
