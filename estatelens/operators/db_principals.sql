WITH s AS (SELECT DISTINCT ON (server_id) * FROM sql_instances),
v AS (
  SELECT *, coalesce(TRY_CAST(coalesce(
      nullif(regexp_extract(product_version, '(\d+)\.\d+\.\d+', 1), ''),
      nullif(regexp_extract(full_version, '(\d+)\.\d+\.\d+', 1), '')) AS INTEGER), 10) AS major
  FROM s
),
dbs AS (SELECT DISTINCT server_id, database_id FROM sql_databases WHERE database_id > 4 AND upper(state_desc) = 'ONLINE'),
p AS (SELECT DISTINCT ON (server_id, database_id, principal_id) * FROM sql_principals WHERE database_id IS NOT NULL)
SELECT p.server_id, p.database_id, p.principal_id, p.name, p.type_desc, p.default_schema_name, p.create_date,
  p.modify_date, CASE WHEN v.major < 11 THEN 'N/A' ELSE p.authentication_type_desc END AS authentication_type_desc
FROM p JOIN dbs USING (server_id, database_id) LEFT JOIN v ON v.server_id = p.server_id
WHERE p.type IN ('S', 'U', 'G', 'R')
  AND lower(rtrim(p.name)) NOT IN ('dbo', 'guest', 'information_schema', 'sys', 'public')
