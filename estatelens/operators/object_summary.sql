WITH o AS (SELECT DISTINCT * FROM sql_objects),
dbs AS (SELECT DISTINCT server_id, database_id FROM sql_databases WHERE database_id > 4 AND upper(state_desc) = 'ONLINE')
SELECT o.server_id, o.database_id, o.schema_id, min(o.schema_name) AS "schema", o.type_desc,
  count(*) AS quantity, max(o.modify_date) AS last_modified
FROM o JOIN dbs USING (server_id, database_id)
WHERE NOT coalesce(o.is_ms_shipped, false)
GROUP BY o.server_id, o.database_id, o.schema_id, o.type_desc
