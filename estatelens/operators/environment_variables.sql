SELECT DISTINCT server_id, environment_id, folder_name, environment_name, variable_name, type AS data_type,
  CASE WHEN sensitive THEN '***SENSITIVE/REDACTED***' ELSE substring(value, 1, 4000) END AS value, description
FROM ssis_environments
