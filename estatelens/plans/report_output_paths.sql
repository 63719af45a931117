WITH s AS (SELECT DISTINCT ON (server_id) * FROM sql_instances),
d AS (SELECT DISTINCT ON (server_id, database_id) * FROM sql_databases WHERE database_id > 4 AND upper(state_desc) = 'ONLINE'),
o AS (SELECT DISTINCT * FROM sql_objects),
sch AS (
  SELECT o.server_id, o.database_id, min(o.schema_name) AS schema_name
  FROM o JOIN d USING (server_id, database_id)
  WHERE trim(o.type) IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR')
    AND lower(rtrim(o.schema_name)) NOT IN ('sys', 'information_schema', 'guest', 'db_owner',
      'db_accessadmin', 'db_securityadmin', 'db_ddladmin', 'db_backupoperator', 'db_datareader',
      'db_datawriter', 'db_denydatareader', 'db_denydatawriter')
  GROUP BY o.server_id, o.database_id, o.schema_id
)
SELECT server_id, CAST(NULL AS INTEGER) AS database_id, CAST(NULL AS VARCHAR) AS schema_name,
  regexp_replace(server_name, '[\\/:*?"<>|]', '_', 'g') AS relative_path FROM s
UNION ALL
SELECT d.server_id, d.database_id, NULL, regexp_replace(s.server_name, '[\\/:*?"<>|]', '_', 'g') || '/'
  || regexp_replace(d.name, '[\\/:*?"<>|]', '_', 'g')
FROM d JOIN s USING (server_id)
UNION ALL
SELECT sch.server_id, sch.database_id, sch.schema_name, regexp_replace(s.server_name, '[\\/:*?"<>|]', '_', 'g') || '/'
  || regexp_replace(d.name, '[\\/:*?"<>|]', '_', 'g') || '/' || regexp_replace(sch.schema_name, '[\\/:*?"<>|]', '_', 'g')
FROM sch JOIN d USING (server_id, database_id) JOIN s USING (server_id)
