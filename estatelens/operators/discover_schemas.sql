WITH o AS (SELECT DISTINCT * FROM sql_objects),
dbs AS (SELECT DISTINCT server_id, database_id FROM sql_databases WHERE database_id > 4 AND upper(state_desc) = 'ONLINE')
SELECT o.server_id, o.database_id, o.schema_id, min(o.schema_name) AS schema_name
FROM o JOIN dbs USING (server_id, database_id)
WHERE trim(o.type) IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR')
  AND lower(rtrim(o.schema_name)) NOT IN ('sys', 'information_schema', 'guest', 'db_owner',
    'db_accessadmin', 'db_securityadmin', 'db_ddladmin', 'db_backupoperator', 'db_datareader',
    'db_datawriter', 'db_denydatareader', 'db_denydatawriter')
GROUP BY o.server_id, o.database_id, o.schema_id
