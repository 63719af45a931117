WITH v AS (
  SELECT server_id, execution_id, landed_at, count(*) AS n, max(start_time) AS start_time, max(end_time) AS end_time
  FROM etl_executions GROUP BY ALL
),
e AS (
  SELECT server_id, execution_id, sum(n) AS rows_, count(*) AS versions, max(landed_at) AS last_landed,
    max(start_time) FILTER (WHERE is_last) AS start_time, max(end_time) FILTER (WHERE is_last) AS end_time
  FROM (SELECT *, landed_at = max(landed_at) OVER (PARTITION BY server_id, execution_id) AS is_last FROM v)
  GROUP BY ALL
)
SELECT server_id, CAST(sum(rows_) AS BIGINT) AS "rows", count(*) AS executions,
  CAST(sum(rows_) - sum(versions) AS BIGINT) AS exact_repeats, CAST(sum(versions) - count(*) AS BIGINT) AS superseded,
  count(*) FILTER (WHERE last_landed > coalesce(end_time, start_time) + INTERVAL 24 HOUR) AS late,
  count(*) FILTER (WHERE end_time IS NULL) AS open
FROM e GROUP BY server_id
