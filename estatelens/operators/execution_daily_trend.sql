WITH latest AS (
  SELECT server_id, execution_id, folder_name, project_name, package_name, status, start_time, end_time,
    executed_as_name, landed_at
  FROM etl_executions
  QUALIFY row_number() OVER (PARTITION BY server_id, execution_id ORDER BY landed_at DESC) = 1
),
d AS (
  SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS runs,
    count(*) FILTER (WHERE status = 4) AS failed
  FROM latest GROUP BY 1
)
SELECT d.day, d.runs, d.failed,
  (SELECT CAST(sum(x.runs) AS DOUBLE) FROM d x WHERE x.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) / 7.0 AS runs_7d_avg
FROM d
