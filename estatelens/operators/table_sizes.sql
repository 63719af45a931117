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
p AS (
  SELECT i.server_id, i.database_id, i.object_id, u.p.rows AS rows_, u.p.total_pages AS tp,
    u.p.used_pages AS up, u.p.data_pages AS dp
  FROM i, unnest(i.partitions) AS u(p)
)
SELECT t.server_id, t.database_id, t.object_id, t.schema_name AS "schema", t.name AS table_name,
  CAST(p.rows_ AS BIGINT) AS row_count,
  CAST(round(CAST(sum(p.tp) AS DECIMAL(38, 0)) * 0.0078125, 2) AS DECIMAL(18, 2)) AS total_mb,
  CAST(round(CAST(sum(p.up) AS DECIMAL(38, 0)) * 0.0078125, 2) AS DECIMAL(18, 2)) AS used_mb,
  CAST(round(CAST(sum(p.dp) AS DECIMAL(38, 0)) * 0.0078125, 2) AS DECIMAL(18, 2)) AS data_mb
FROM scoped t JOIN p ON p.server_id = t.server_id AND p.database_id = t.database_id AND p.object_id = t.object_id
WHERE trim(t.type) = 'U'
GROUP BY t.server_id, t.database_id, t.object_id, t.schema_name, t.name, p.rows_
