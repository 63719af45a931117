WITH s AS (SELECT DISTINCT * FROM agent_job_steps),
r AS (
  SELECT server_id, command, instr(lower(command), '/file ') AS p
  FROM s
  WHERE lower(subsystem) IN ('ssis', 'cmdexec', 'powershell')
    AND (contains(lower(command), '/file ') OR contains(lower(command), '.dtsx'))
),
q AS (
  SELECT *, CASE WHEN p > 0 THEN instr(substring(command, p + 7), '"') END AS qrel FROM r
)
SELECT DISTINCT server_id,
  CASE WHEN p > 0 THEN CASE WHEN qrel > 0 THEN substring(command, p + 7, qrel - 1) END
       WHEN contains(command, '\') THEN regexp_extract(command, '^([\s\S]*\\)', 1)
       ELSE rtrim(command, ' ') END AS dtsx_path
FROM q
WHERE (CASE WHEN p > 0 THEN CASE WHEN qrel > 0 THEN substring(command, p + 7, qrel - 1) END
       WHEN contains(command, '\') THEN regexp_extract(command, '^([\s\S]*\\)', 1)
       ELSE rtrim(command, ' ') END) IS NOT NULL
