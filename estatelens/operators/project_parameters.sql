WITH p AS (SELECT DISTINCT * FROM ssis_projects)
SELECT p.server_id, p.project_id, p.folder_name, p.project_name, u.x.parameter_name AS parameter_name,
  u.x.data_type AS data_type,
  CASE WHEN u.x.sensitive THEN '***SENSITIVE/REDACTED***' ELSE substring(u.x.design_default_value, 1, 4000) END
    AS default_value,
  u.x.description AS description, u.x.required AS required
FROM p, unnest(p.parameters) AS u(x)
WHERE u.x.object_type = 20
