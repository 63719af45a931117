WITH s AS (SELECT DISTINCT * FROM agent_job_steps)
SELECT server_id, job_id, step_id, job_name, step_name,
  regexp_replace(translate(command, chr(13) || chr(10), '  '), '^\s+|\s+$', '', 'g') AS sql_text
FROM s
WHERE lower(subsystem) = 'tsql' AND length(rtrim(command, ' ')) > 10
