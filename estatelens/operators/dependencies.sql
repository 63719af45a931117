WITH o AS (SELECT DISTINCT * FROM sql_objects),
d AS (SELECT DISTINCT * FROM sql_databases),
dbs AS (SELECT server_id, database_id FROM d WHERE database_id > 4 AND upper(state_desc) = 'ONLINE'),
names AS (
  SELECT o.server_id, o.database_id, min(o.schema_name) AS scope_name, lower(rtrim(min(o.schema_name))) AS skey
  FROM o JOIN dbs USING (server_id, database_id)
  WHERE trim(o.type) IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR')
    AND lower(rtrim(o.schema_name)) NOT IN ('sys', 'information_schema', 'guest', 'db_owner',
      'db_accessadmin', 'db_securityadmin', 'db_ddladmin', 'db_backupoperator', 'db_datareader',
      'db_datawriter', 'db_denydatareader', 'db_denydatawriter')
  GROUP BY o.server_id, o.database_id, o.schema_id
),
e AS (
  SELECT dp.server_id, dp.database_id, r.schema_name AS referencing_schema, r.name AS referencing_object,
    dp.referencing_minor_id, coalesce(dp.referenced_schema_name, t.schema_name) AS referenced_schema,
    coalesce(dp.referenced_entity_name, t.name) AS referenced_object, dp.referenced_server_name,
    dp.referenced_database_name, dp.referenced_schema_name AS stored_schema
  FROM sql_dependencies dp
  LEFT JOIN o r ON r.server_id = dp.server_id AND r.database_id = dp.database_id AND r.object_id = dp.referencing_id
  LEFT JOIN o t ON t.server_id = dp.server_id AND t.database_id = dp.database_id AND t.object_id = dp.referenced_id
),
k AS (
  SELECT e.*, lower(rtrim(referencing_schema)) AS key FROM e
  UNION ALL
  SELECT e.*, lower(rtrim(stored_schema)) AS key FROM e WHERE stored_schema IS NOT NULL
)
SELECT DISTINCT k.server_id, k.database_id, n.scope_name AS scope_schema, k.referencing_schema,
  k.referencing_object, k.referencing_minor_id, k.referenced_schema, k.referenced_object,
  k.referenced_server_name, k.referenced_database_name
FROM k JOIN names n ON n.server_id = k.server_id AND n.database_id = k.database_id AND n.skey = k.key
