WITH d AS (SELECT DISTINCT * FROM sql_databases),
f AS (
  SELECT d.server_id, d.database_id,
    sum(CASE WHEN u.f.file_type = 0 THEN u.f.size_pages END) AS data_pages,
    count(CASE WHEN u.f.file_type = 0 THEN 1 END) AS data_files,
    sum(CASE WHEN u.f.file_type = 1 THEN u.f.size_pages END) AS log_pages,
    count(CASE WHEN u.f.file_type = 1 THEN 1 END) AS log_files
  FROM d, unnest(d.files) AS u(f) GROUP BY ALL
)
SELECT d.server_id, d.database_id, d.name, d.create_date, d.compatibility_level, d.recovery_model_desc,
  d.state_desc, d.collation_name, d.is_read_only, d.is_auto_shrink_on,
  CASE WHEN f.data_files > 0 THEN CAST(coalesce(f.data_pages, 0) AS DOUBLE) * 8 / 1024 END AS data_mb,
  CASE WHEN f.log_files > 0 THEN CAST(coalesce(f.log_pages, 0) AS DOUBLE) * 8 / 1024 END AS log_mb
FROM d LEFT JOIN f USING (server_id, database_id)
WHERE d.database_id > 4
