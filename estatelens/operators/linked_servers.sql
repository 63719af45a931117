WITH s AS (SELECT DISTINCT ON (server_id) * FROM sql_instances)
SELECT s.server_id, u.l.name AS name, u.l.product AS product, u.l.provider AS provider,
  u.l.data_source AS data_source, u.l.catalog AS catalog, u.l.is_remote_login_enabled AS is_remote_login_enabled,
  u.l.is_data_access_enabled AS is_data_access_enabled, u.l.modify_date AS modify_date
FROM s, unnest(s.linked_servers) AS u(l)
WHERE u.l.is_linked
