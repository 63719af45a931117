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
c AS (SELECT DISTINCT * FROM sql_columns),
e AS (
  SELECT i.server_id, i.database_id, i.object_id, i.name AS pk_name, u.ic.column_id AS column_id,
    u.ic.key_ordinal AS position
  FROM i, unnest(i.index_columns) AS u(ic) WHERE i.is_primary_key
)
SELECT e.server_id, e.database_id, e.object_id, t.schema_name AS "schema", t.name AS table_name, e.pk_name,
  c.name AS column_name, e.position
FROM e
JOIN scoped t ON t.server_id = e.server_id AND t.database_id = e.database_id AND t.object_id = e.object_id
JOIN c ON c.server_id = e.server_id AND c.database_id = e.database_id AND c.object_id = e.object_id
  AND c.column_id = e.column_id
