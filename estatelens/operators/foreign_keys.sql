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
c AS (SELECT DISTINCT * FROM sql_columns),
f AS (
  SELECT k.server_id, k.database_id, k.object_id AS fk_object_id, k.name AS fk_name,
    k.parent_object_id AS child_id, k.referenced_object_id AS parent_id, k.delete_referential_action_desc,
    k.update_referential_action_desc, k.is_disabled, u.fc.constraint_column_id AS position,
    u.fc.parent_column_id AS child_col, u.fc.referenced_column_id AS parent_col
  FROM o k, unnest(k.fk_columns) AS u(fc) WHERE trim(k.type) = 'F'
)
SELECT f.server_id, f.database_id, f.fk_object_id, ch.schema_name AS child_schema, ch.name AS child_table,
  f.fk_name, cc.name AS fk_column, f.position, pa.schema_name AS parent_schema, pa.name AS parent_table,
  pc.name AS parent_column, f.delete_referential_action_desc, f.update_referential_action_desc, f.is_disabled
FROM f
JOIN scoped ch ON ch.server_id = f.server_id AND ch.database_id = f.database_id AND ch.object_id = f.child_id
JOIN c cc ON cc.server_id = f.server_id AND cc.database_id = f.database_id AND cc.object_id = f.child_id
  AND cc.column_id = f.child_col
JOIN c pc ON pc.server_id = f.server_id AND pc.database_id = f.database_id AND pc.object_id = f.parent_id
  AND pc.column_id = f.parent_col
LEFT JOIN o pa ON pa.server_id = f.server_id AND pa.database_id = f.database_id AND pa.object_id = f.parent_id
