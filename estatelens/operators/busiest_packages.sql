WITH latest AS (
  SELECT server_id, execution_id, folder_name, project_name, package_name, status, start_time, end_time,
    executed_as_name, landed_at
  FROM etl_executions
  QUALIFY row_number() OVER (PARTITION BY server_id, execution_id ORDER BY landed_at DESC) = 1
),
r AS (
  SELECT server_id, lower(folder_name) AS folder_name, lower(project_name) AS project_name,
    lower(package_name) AS package_name, count(*) AS runs
  FROM latest GROUP BY 1, 2, 3, 4
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY runs DESC, folder_name, project_name, package_name) AS rk
  FROM r
)
SELECT server_id, folder_name, project_name, package_name, runs, CAST(rk AS INTEGER) AS rank FROM k WHERE rk <= 10
