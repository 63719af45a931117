WITH s AS (SELECT DISTINCT server_id FROM sql_instances),
d AS (SELECT DISTINCT server_id, database_id FROM sql_databases WHERE database_id > 4),
o AS (SELECT DISTINCT * FROM sql_objects),
uo AS (SELECT o.* FROM o JOIN d USING (server_id, database_id)),
t AS (SELECT server_id, database_id, object_id FROM uo WHERE trim(type) = 'U'),
c AS (SELECT DISTINCT server_id, database_id, object_id, column_id FROM sql_columns),
p AS (SELECT DISTINCT * FROM ssis_projects)
SELECT s.server_id,
  CAST(coalesce((SELECT count(*) FROM d WHERE d.server_id = s.server_id), 0) AS BIGINT) AS user_databases,
  CAST(coalesce((SELECT count(*) FROM t WHERE t.server_id = s.server_id), 0) AS BIGINT) AS tables,
  CAST(coalesce((SELECT count(*) FROM c JOIN t USING (server_id, database_id, object_id) WHERE c.server_id = s.server_id), 0) AS BIGINT) AS columns,
  CAST(coalesce((SELECT count(*) FROM uo WHERE uo.server_id = s.server_id AND trim(uo.type) IN ('P', 'V', 'FN', 'IF', 'TF', 'TR')), 0) AS BIGINT) AS modules,
  CAST(coalesce((SELECT count(DISTINCT job_id) FROM agent_job_steps j WHERE j.server_id = s.server_id), 0) AS BIGINT) AS jobs,
  CAST(coalesce((SELECT count(*) FROM p WHERE p.server_id = s.server_id), 0) AS BIGINT) AS projects,
  CAST(coalesce((SELECT sum(len(packages)) FROM p WHERE p.server_id = s.server_id), 0) AS BIGINT) AS deployed_packages,
  CAST(coalesce((SELECT count(*) FROM (SELECT DISTINCT origin, path FROM package_files f WHERE f.server_id = s.server_id)), 0) AS BIGINT) AS package_files
FROM s
