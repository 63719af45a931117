SELECT DISTINCT server_id, database_id, name FROM sql_databases
WHERE database_id > 4 AND upper(state_desc) = 'ONLINE'
