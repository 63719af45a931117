WITH latest AS (
  SELECT server_id, execution_id, folder_name, project_name, package_name, status, start_time
  FROM etl_executions
  QUALIFY row_number() OVER (PARTITION BY server_id, execution_id ORDER BY landed_at DESC) = 1
),
runs AS (
  SELECT server_id, lower(folder_name) AS f, lower(project_name) AS p, lower(package_name) AS k, count(*) AS n,
    max(start_time) AS last_start, max(CASE WHEN status = 4 THEN start_time END) AS last_failure
  FROM latest GROUP BY ALL
),
inv AS (
  SELECT p.server_id, p.project_id, p.folder_name, p.project_name, u.k.name AS package_name, p.last_deployed_time
  FROM (SELECT DISTINCT * FROM ssis_projects) p, unnest(p.packages) AS u(k)
)
SELECT inv.server_id, inv.project_id, inv.folder_name, inv.project_name, inv.package_name, inv.last_deployed_time,
  CAST(coalesce(runs.n, 0) AS BIGINT) AS runs, runs.last_start, runs.last_failure
FROM inv LEFT JOIN runs ON runs.server_id = inv.server_id AND runs.f = lower(inv.folder_name)
  AND runs.p = lower(inv.project_name) AND runs.k = lower(inv.package_name)
