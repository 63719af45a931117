WITH s AS (SELECT DISTINCT * FROM agent_job_steps)
SELECT server_id, job_id, step_id, job_name, step_name, subsystem, command AS ssis_command
FROM s
WHERE step_id IS NOT NULL AND (lower(subsystem) = 'ssis' OR lower(command) LIKE '%dtsx%'
  OR lower(command) LIKE '%ssisdb%' OR lower(command) LIKE '%.ispac%')
