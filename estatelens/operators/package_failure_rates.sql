WITH latest AS (
  SELECT server_id, execution_id, folder_name, project_name, package_name, status, start_time, end_time,
    executed_as_name, landed_at
  FROM etl_executions
  QUALIFY row_number() OVER (PARTITION BY server_id, execution_id ORDER BY landed_at DESC) = 1
)
SELECT server_id, lower(folder_name) AS folder_name, lower(project_name) AS project_name,
  lower(package_name) AS package_name, count(*) AS runs, count(*) FILTER (WHERE status = 4) AS failed,
  CAST(count(*) FILTER (WHERE status = 4) AS DOUBLE) / count(*) AS failure_rate,
  max(CASE WHEN status = 4 THEN start_time END) AS last_failure
FROM latest GROUP BY 1, 2, 3, 4
