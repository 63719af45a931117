WITH o AS (SELECT DISTINCT * FROM sql_objects),
d AS (SELECT DISTINCT * FROM sql_databases),
i AS (SELECT DISTINCT * FROM sql_indexes),
s AS (SELECT DISTINCT ON (server_id) * FROM sql_instances),
pk AS (SELECT DISTINCT server_id, database_id, object_id FROM i WHERE is_primary_key),
r AS (
  SELECT i.server_id, i.database_id, i.object_id, sum(u.p.rows) AS row_count
  FROM i, unnest(i.partitions) AS u(p) WHERE i.index_id IN (0, 1) GROUP BY ALL
),
t AS (
  SELECT o.server_id, o.database_id, o.object_id, s.server_name, d.name AS database_name,
    o.schema_name AS "schema", o.name AS table_name, CAST(r.row_count AS BIGINT) AS row_count
  FROM o
  JOIN d ON d.server_id = o.server_id AND d.database_id = o.database_id
  LEFT JOIN r ON r.server_id = o.server_id AND r.database_id = o.database_id AND r.object_id = o.object_id
  LEFT JOIN s ON s.server_id = o.server_id
  WHERE trim(o.type) = 'U' AND d.database_id > 4 AND upper(d.state_desc) = 'ONLINE'
    AND NOT EXISTS (SELECT 1 FROM pk WHERE pk.server_id = o.server_id AND pk.database_id = o.database_id
                    AND pk.object_id = o.object_id)
)
SELECT *, row_number() OVER (ORDER BY row_count DESC NULLS LAST, server_id, database_id, object_id) AS rank FROM t
