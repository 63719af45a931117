WITH s AS (SELECT DISTINCT * FROM agent_job_steps),
r AS (
  SELECT server_id, job_id, step_id, regexp_extract(command, '([^"'' ]*\.[dD][tT][sS][xX])', 1) AS reference FROM s
),
k AS (
  SELECT *, CASE WHEN starts_with(lower(reference), '\ssisdb\') THEN 'catalog' ELSE 'file' END AS kind,
    string_split(substring(reference, 9), '\') AS parts
  FROM r WHERE reference <> ''
),
inv AS (
  SELECT DISTINCT p.server_id, lower(p.folder_name || '\' || p.project_name || '\' || u.k.name) AS key
  FROM (SELECT DISTINCT * FROM ssis_projects) p, unnest(p.packages) AS u(k)
),
scan AS (
  SELECT DISTINCT server_id, lower(path) AS key FROM package_files
  WHERE (origin = 'filesystem' AND (lower(path) LIKE '%.dtsx' OR lower(path) LIKE '%.dtsconfig' OR lower(path) LIKE '%.params')
         AND octet_length(content) > 0)
)
SELECT k.server_id, k.job_id, k.step_id, k.reference, k.kind,
  CASE WHEN k.kind = 'catalog' THEN EXISTS (SELECT 1 FROM inv WHERE inv.server_id = k.server_id
         AND inv.key = lower(concat_ws('\', k.parts[1], k.parts[2], k.parts[3])))
       ELSE EXISTS (SELECT 1 FROM scan WHERE scan.server_id = k.server_id AND scan.key = lower(k.reference)) END AS found
FROM k
