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
),
i AS (SELECT DISTINCT * FROM sql_indexes),
pk AS (SELECT DISTINCT server_id, database_id, object_id FROM i WHERE is_primary_key),
parts AS (
  SELECT i.server_id, i.database_id, i.object_id, u.p.partition_number AS partition_number, u.p.rows AS row_count
  FROM i, unnest(i.partitions) AS u(p) WHERE i.index_id IN (0, 1)
)
SELECT t.server_id, t.database_id, t.object_id, t.schema_name AS "schema", t.name AS table_name,
  CAST(p.partition_number AS INTEGER) AS partition_number, CAST(p.row_count AS BIGINT) AS row_count,
  'SIN PK - RIESGO CDC' AS alerta
FROM scoped t
LEFT JOIN parts p ON p.server_id = t.server_id AND p.database_id = t.database_id AND p.object_id = t.object_id
WHERE trim(t.type) = 'U'
  AND NOT EXISTS (SELECT 1 FROM pk WHERE pk.server_id = t.server_id AND pk.database_id = t.database_id
                  AND pk.object_id = t.object_id)
