WITH o AS (SELECT DISTINCT * FROM sql_objects),
d AS (SELECT DISTINCT * FROM sql_databases),
dbs AS (SELECT server_id, database_id FROM d WHERE database_id > 4 AND upper(state_desc) = 'ONLINE'),
sch AS (
  SELECT DISTINCT o.server_id, o.database_id, lower(rtrim(o.schema_name)) AS skey
  FROM o JOIN dbs USING (server_id, database_id)
  WHERE trim(o.type) IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR')
    AND lower(rtrim(o.schema_name)) NOT IN ('sys', 'information_schema', 'guest', 'db_owner',
      'db_accessadmin', 'db_securityadmin', 'db_ddladmin', 'db_backupoperator', 'db_datareader',
      'db_datawriter', 'db_denydatareader', 'db_denydatawriter')
),
scoped AS (
  SELECT o.* FROM o JOIN sch
    ON o.server_id = sch.server_id AND o.database_id = sch.database_id
   AND lower(rtrim(o.schema_name)) = sch.skey
),
i AS (SELECT DISTINCT * FROM sql_indexes),
c AS (SELECT DISTINCT * FROM sql_columns),
idx AS (
  SELECT i.* FROM i JOIN scoped t ON t.server_id = i.server_id AND t.database_id = i.database_id
    AND t.object_id = i.object_id
  WHERE i.object_id > 100 AND i.name IS NOT NULL
),
e AS (
  SELECT idx.server_id, idx.database_id, idx.object_id, idx.index_id, c.name AS col,
    coalesce(u.ic.is_included_column, false) AS inc, u.ic.key_ordinal AS ko, u.ic.index_column_id AS ici
  FROM idx, unnest(idx.index_columns) AS u(ic)
  JOIN c ON c.server_id = idx.server_id AND c.database_id = idx.database_id AND c.object_id = idx.object_id
    AND c.column_id = u.ic.column_id
),
l AS (
  SELECT server_id, database_id, object_id, index_id,
    string_agg(CASE WHEN NOT inc THEN col END, ', ' ORDER BY ko, ici) AS key_columns,
    string_agg(CASE WHEN inc THEN col END, ', ' ORDER BY ko, ici) AS included_columns
  FROM e GROUP BY ALL
)
SELECT idx.server_id, idx.database_id, idx.object_id, idx.index_id, t.schema_name AS "schema",
  t.name AS table_name, idx.name AS index_name, idx.type_desc, idx.is_unique, idx.is_primary_key,
  idx.filter_definition, l.key_columns, l.included_columns
FROM idx
JOIN scoped t ON t.server_id = idx.server_id AND t.database_id = idx.database_id AND t.object_id = idx.object_id
LEFT JOIN l ON l.server_id = idx.server_id AND l.database_id = idx.database_id AND l.object_id = idx.object_id
  AND l.index_id = idx.index_id
