WITH latest AS (
  SELECT server_id, execution_id, folder_name, project_name, package_name, status, start_time, end_time,
    executed_as_name, landed_at
  FROM etl_executions
  QUALIFY row_number() OVER (PARTITION BY server_id, execution_id ORDER BY landed_at DESC) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY start_time DESC, execution_id DESC) AS rk FROM latest
)
SELECT server_id, execution_id, folder_name, project_name, package_name, status,
  CASE status WHEN 1 THEN 'Created' WHEN 2 THEN 'Running' WHEN 3 THEN 'Canceled' WHEN 4 THEN 'Failed'
    WHEN 5 THEN 'Pending' WHEN 6 THEN 'Unexpected' WHEN 7 THEN 'Succeeded' WHEN 8 THEN 'Stopping'
    WHEN 9 THEN 'Completed' ELSE 'Unknown' END AS status_desc,
  start_time, end_time,
  CAST(epoch(date_trunc('second', end_time)) - epoch(date_trunc('second', start_time)) AS BIGINT) AS duration_seconds,
  executed_as_name
FROM ranked WHERE rk <= 200
