WITH p AS (SELECT DISTINCT * FROM ssis_projects)
SELECT p.server_id, p.project_id, p.folder_name, p.project_name, u.k.name AS package_name, p.deployed_by_name,
  p.last_deployed_time, p.description AS project_desc
FROM p, unnest(p.packages) AS u(k)
