WITH s AS (SELECT DISTINCT * FROM agent_job_steps),
x AS (SELECT s.*, unnest(CASE WHEN len(s.schedules) = 0 OR s.schedules IS NULL THEN [NULL] ELSE s.schedules END) AS sc FROM s)
SELECT server_id, job_id, job_name, job_enabled, job_description, category_name AS category, step_id, step_name,
  subsystem, command AS step_command, database_name, output_file_name, sc.schedule_id AS schedule_id,
  sc.name AS schedule_name, sc.enabled AS schedule_enabled,
  CASE sc.freq_type WHEN 1 THEN 'Once' WHEN 4 THEN 'Daily' WHEN 8 THEN 'Weekly' WHEN 16 THEN 'Monthly'
    WHEN 32 THEN 'Monthly-relative' WHEN 64 THEN 'Agent start' WHEN 128 THEN 'Idle'
    ELSE CAST(sc.freq_type AS VARCHAR) END AS frequency,
  sc.active_start_time AS active_start_time
FROM x
