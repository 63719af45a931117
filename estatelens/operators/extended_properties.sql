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
p AS (
  SELECT s.server_id, s.database_id, s.object_id, s.schema_name, s.name, u.p.name AS pname,
    u.p.value AS pvalue, u.p.minor_id AS minor_id
  FROM scoped s, unnest(s.properties) AS u(p)
)
SELECT p.server_id, p.database_id, p.object_id, p.schema_name AS "schema", p.name AS object_name,
  p.pname AS property_name, substring(p.pvalue, 1, 4000) AS property_value, p.minor_id,
  CASE WHEN p.minor_id > 0 THEN c.name END AS column_name
FROM p LEFT JOIN c ON c.server_id = p.server_id AND c.database_id = p.database_id AND c.object_id = p.object_id
  AND c.column_id = p.minor_id AND p.minor_id > 0
