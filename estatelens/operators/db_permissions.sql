WITH dbs AS (SELECT DISTINCT server_id, database_id FROM sql_databases WHERE database_id > 4 AND upper(state_desc) = 'ONLINE'),
p AS (SELECT DISTINCT ON (server_id, database_id, principal_id) * FROM sql_principals WHERE database_id IS NOT NULL),
o AS (SELECT DISTINCT ON (server_id, database_id, object_id) * FROM sql_objects),
x AS (
  SELECT p.server_id, p.database_id, p.principal_id, p.name, p.type_desc,
    unnest(CASE WHEN len(p.permissions) = 0 OR p.permissions IS NULL THEN [NULL] ELSE p.permissions END) AS e
  FROM p JOIN dbs USING (server_id, database_id)
  WHERE p.type IN ('S', 'U', 'G', 'R')
    AND lower(rtrim(p.name)) NOT IN ('dbo', 'guest', 'information_schema', 'sys', 'public')
)
SELECT x.server_id, x.database_id, x.principal_id, x.name AS principal, x.type_desc AS principal_type,
  x.e.permission_name AS permission_name, x.e.state_desc AS permission_state, x.e.class_desc AS class_desc,
  o.schema_name AS obj_schema, o.name AS obj_name
FROM x LEFT JOIN o ON o.server_id = x.server_id AND o.database_id = x.database_id AND o.object_id = x.e.major_id
  AND x.e.class = 1
