WITH o AS (SELECT DISTINCT * FROM sql_objects)
SELECT server_id, database_id, object_id, schema_name AS "schema", name, trim(type) AS type,
  CAST(len(regexp_extract_all(definition, 'Orders', 0, 'i')) AS BIGINT) AS hits
FROM o
WHERE trim(type) IN ('P', 'V', 'FN', 'IF', 'TF', 'TR') AND definition IS NOT NULL
  AND len(regexp_extract_all(definition, 'Orders', 0, 'i')) > 0
