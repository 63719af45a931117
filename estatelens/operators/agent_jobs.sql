WITH s AS (SELECT DISTINCT * FROM agent_job_steps),
x AS (SELECT s.*, unnest(CASE WHEN len(s.schedules) = 0 OR s.schedules IS NULL THEN [NULL] ELSE s.schedules END) AS sc FROM s)
SELECT server_id, job_id, job_name, job_enabled, job_description AS description, category_name AS category, step_id,
  step_name, subsystem, command AS step_command, database_name, output_file_name, sc.schedule_id AS schedule_id,
  sc.name AS schedule_name, sc.enabled AS schedule_enabled, sc.freq_type AS freq_type, sc.freq_interval AS freq_interval,
  sc.freq_subday_type AS freq_subday_type, sc.freq_subday_interval AS freq_subday_interval,
  sc.active_start_time AS active_start_time
FROM x
