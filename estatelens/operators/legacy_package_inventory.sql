WITH f AS (SELECT DISTINCT ON (server_id, path) * FROM package_files WHERE origin = 'msdb')
SELECT server_id, path, regexp_extract(path, '[^\\]*$') AS package_name, folder, modified_time AS created,
  CAST(octet_length(content) // 1024 AS BIGINT) AS size_kb
FROM f
