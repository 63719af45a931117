WITH o AS (SELECT DISTINCT * FROM sql_objects),
d AS (SELECT DISTINCT * FROM sql_databases),
dbs AS (SELECT server_id, database_id FROM d WHERE database_id > 4 AND upper(state_desc) = 'ONLINE'),
sch AS (
  SELECT DISTINCT o.server_id, o.database_id, lower(rtrim(o.schema_name)) AS skey
  FROM o JOIN dbs USING (server_id, database_id)
  WHERE trim(o.type) IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR')
    AND lower(rtrim(o.schema_name)) NOT IN ('sys', 'information_schema', 'guest', 'db_owner',
      'db_accessadmin', 'db_securityadmin', 'db_ddladmin', 'db_backupoperator', 'db_datareader',
      'db_datawriter', 'db_denydatareader', 'db_denydatawriter')
),
scoped AS (
  SELECT o.* FROM o JOIN sch
    ON o.server_id = sch.server_id AND o.database_id = sch.database_id
   AND lower(rtrim(o.schema_name)) = sch.skey
)
SELECT d.server_id, d.database_id, u.t.user_type_id AS user_type_id, u.t.schema_name AS "schema",
  u.t.name AS type_name, u.t.base_type AS base_type, u.t.max_length AS max_length, u.t.precision AS precision,
  u.t.scale AS scale, u.t.is_nullable AS is_nullable, u.t.is_table_type AS is_table_type
FROM d, unnest(d.user_types) AS u(t)
WHERE EXISTS (SELECT 1 FROM sch WHERE sch.server_id = d.server_id AND sch.database_id = d.database_id
              AND sch.skey = lower(rtrim(u.t.schema_name)))
