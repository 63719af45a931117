WITH s AS (SELECT DISTINCT ON (server_id) * FROM sql_instances),
m AS (
  SELECT *, coalesce(
      nullif(regexp_extract(product_version, '(\d+)\.\d+\.\d+', 1), ''),
      nullif(regexp_extract(full_version, '(\d+)\.\d+\.\d+', 1), '')) AS found
  FROM s
)
SELECT server_id, product_version, product_level, edition, full_version,
  CAST(coalesce(TRY_CAST(found AS INTEGER), 10) AS INTEGER) AS major,
  CASE TRY_CAST(found AS INTEGER) WHEN 10 THEN '2008/2008R2' WHEN 11 THEN '2012' WHEN 12 THEN '2014'
    WHEN 13 THEN '2016' WHEN 14 THEN '2017' WHEN 15 THEN '2019' WHEN 16 THEN '2022' ELSE 'Unknown' END AS release,
  coalesce(TRY_CAST(found AS INTEGER), 10) >= 14 AS has_string_agg,
  coalesce(TRY_CAST(found AS INTEGER), 10) >= 13 AS has_temporal
FROM m
