SELECT DISTINCT server_id, principal_id, name, type_desc, is_disabled, create_date, modify_date,
  default_database_name, default_language_name
FROM sql_principals
WHERE database_id IS NULL AND type IN ('S', 'U', 'G') AND NOT starts_with(name, '##')
  AND lower(rtrim(name)) NOT IN ('sa', 'nt authority\system', 'nt service\mssqlserver')
