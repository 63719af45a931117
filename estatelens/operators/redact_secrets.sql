WITH o AS (SELECT DISTINCT * FROM sql_objects),
r AS (
  SELECT server_id, database_id, object_id, definition,
    regexp_replace(regexp_replace(regexp_replace(definition,
      '(password|pwd)\s*=\s*[^;"\r\n]+', '\1=***REDACTED***', 'gi'),
      '(password|pwd)="[^"]*"', '\1="***REDACTED***"', 'gi'),
      '(token|apikey|secret|api_key)\s*=\s*\S+', '\1=***REDACTED***', 'gi') AS text
  FROM o WHERE definition IS NOT NULL
)
SELECT server_id, database_id, object_id, text, text <> definition AS changed FROM r
