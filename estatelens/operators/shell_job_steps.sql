WITH s AS (SELECT DISTINCT * FROM agent_job_steps)
SELECT server_id, job_id, step_id, job_name, step_name, subsystem, command AS script_command
FROM s WHERE lower(subsystem) IN ('cmdexec', 'powershell')
