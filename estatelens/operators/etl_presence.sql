WITH s AS (SELECT DISTINCT server_id FROM sql_instances),
c AS (SELECT DISTINCT server_id FROM sql_databases WHERE lower(rtrim(name)) = 'ssisdb'),
l AS (SELECT server_id, count(DISTINCT path) AS n FROM package_files WHERE origin = 'msdb' GROUP BY server_id)
SELECT s.server_id, c.server_id IS NOT NULL AS has_catalog, CAST(coalesce(l.n, 0) AS BIGINT) AS legacy_package_count
FROM s LEFT JOIN c USING (server_id) LEFT JOIN l USING (server_id)
