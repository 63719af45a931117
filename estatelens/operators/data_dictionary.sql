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
c AS (SELECT DISTINCT * FROM sql_columns),
i AS (SELECT DISTINCT * FROM sql_indexes),
parts AS (
  SELECT i.server_id, i.database_id, i.object_id, u.p.partition_number AS partition_number, u.p.rows AS row_count
  FROM i, unnest(i.partitions) AS u(p) WHERE i.index_id IN (0, 1)
),
descr AS (
  SELECT t.server_id, t.database_id, t.object_id, u.p.minor_id AS column_id, max(u.p.value) AS column_description
  FROM scoped t, unnest(t.properties) AS u(p)
  WHERE lower(u.p.name) = 'ms_description' GROUP BY ALL
)
SELECT t.server_id, t.database_id, t.schema_name AS "schema", t.object_id, t.name AS table_name, t.create_date,
  t.modify_date, CAST(p.partition_number AS INTEGER) AS partition_number, CAST(p.row_count AS BIGINT) AS row_count,
  c.name AS column_name, c.column_id, c.type_name AS data_type, c.max_length, c.precision, c.scale,
  c.is_nullable, c.is_identity, df.definition AS default_value, de.column_description
FROM scoped t
JOIN c ON c.server_id = t.server_id AND c.database_id = t.database_id AND c.object_id = t.object_id
LEFT JOIN parts p ON p.server_id = t.server_id AND p.database_id = t.database_id AND p.object_id = t.object_id
LEFT JOIN o df ON df.server_id = c.server_id AND df.database_id = c.database_id AND df.object_id = c.default_object_id
LEFT JOIN descr de ON de.server_id = c.server_id AND de.database_id = c.database_id AND de.object_id = c.object_id
  AND de.column_id = c.column_id
WHERE trim(t.type) = 'U'
