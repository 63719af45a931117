WITH p AS (SELECT DISTINCT * FROM sql_principals WHERE database_id IS NOT NULL),
dbs AS (SELECT DISTINCT server_id, database_id FROM sql_databases WHERE database_id > 4 AND upper(state_desc) = 'ONLINE'),
m AS (
  SELECT DISTINCT p.server_id, p.database_id, p.principal_id AS member_principal_id, p.name AS member_name,
    p.type_desc AS member_type, u.r AS role_principal_id
  FROM p JOIN dbs USING (server_id, database_id), unnest(p.member_of) AS u(r)
)
SELECT m.server_id, m.database_id, m.role_principal_id, m.member_principal_id, r.name AS role_name,
  m.member_name, m.member_type
FROM m JOIN p r ON r.server_id = m.server_id AND r.database_id = m.database_id AND r.principal_id = m.role_principal_id
