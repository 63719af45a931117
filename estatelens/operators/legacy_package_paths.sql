WITH f AS (SELECT DISTINCT ON (server_id, path) * FROM package_files WHERE origin = 'msdb'),
p AS (SELECT server_id, path, coalesce(folder, '') || '\' || regexp_extract(path, '[^\\]*$') AS package_path FROM f)
SELECT server_id, path, package_path,
  regexp_replace(regexp_replace(replace(package_path, '\', '_'), '^_', ''), '^\s+|\s+$', '', 'g') AS safe_name
FROM p
