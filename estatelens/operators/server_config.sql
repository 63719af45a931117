WITH s AS (SELECT DISTINCT ON (server_id) * FROM sql_instances),
v AS (
  SELECT *, coalesce(TRY_CAST(coalesce(
      nullif(regexp_extract(product_version, '(\d+)\.\d+\.\d+', 1), ''),
      nullif(regexp_extract(full_version, '(\d+)\.\d+\.\d+', 1), '')) AS INTEGER), 10) AS major
  FROM s
),
u AS (SELECT server_id, count(*) AS n FROM (SELECT DISTINCT server_id, database_id FROM sql_databases) WHERE database_id > 4 GROUP BY server_id)
SELECT v.server_id, server_name, machine_name, instance_name, product_version, product_level AS service_pack, edition,
  engine_edition, "collation", is_clustered, is_hadr, fulltext, CAST(coalesce(u.n, 0) AS BIGINT) AS user_db_count,
  sqlserver_start_time AS start_time,
  CAST(CASE WHEN major >= 11 THEN physical_memory_kb // 1024 ELSE physical_memory_in_bytes // 1048576 END AS BIGINT) AS memory_mb,
  cpu_count
FROM v LEFT JOIN u USING (server_id)
