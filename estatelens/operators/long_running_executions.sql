WITH latest AS (
  SELECT server_id, execution_id, folder_name, project_name, package_name, status, start_time, end_time,
    executed_as_name, landed_at
  FROM etl_executions
  QUALIFY row_number() OVER (PARTITION BY server_id, execution_id ORDER BY landed_at DESC) = 1
),
f AS (
  SELECT server_id, execution_id, lower(folder_name) AS folder_name, lower(project_name) AS project_name,
    lower(package_name) AS package_name, start_time,
    CAST(epoch(date_trunc('second', end_time)) - epoch(date_trunc('second', start_time)) AS BIGINT) AS duration_seconds
  FROM latest WHERE end_time IS NOT NULL
),
m AS (
  SELECT server_id, folder_name, project_name, package_name, min(duration_seconds) AS median
  FROM (
    SELECT f1.*, (SELECT count(*) FROM f f2 WHERE f2.server_id = f1.server_id AND f2.folder_name = f1.folder_name
        AND f2.project_name = f1.project_name AND f2.package_name = f1.package_name
        AND f2.duration_seconds <= f1.duration_seconds) AS at_most,
      count(*) OVER (PARTITION BY server_id, folder_name, project_name, package_name) AS total
    FROM f f1
  ) WHERE at_most * 2 >= total
  GROUP BY ALL
)
SELECT f.server_id, f.execution_id, f.folder_name, f.project_name, f.package_name, f.start_time,
  f.duration_seconds, CAST(m.median AS BIGINT) AS median
FROM f JOIN m USING (server_id, folder_name, project_name, package_name)
WHERE f.duration_seconds > 3 * m.median
