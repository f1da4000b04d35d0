WITH parts AS (
    SELECT *,
           lower(resource_type) AS type_key,
           coalesce(resource_home_tenant, home_tenant) AS tenant,
           nullif(regexp_extract(lower(resource_id), '^/accounts/([^/]+)', 1), '') AS account
    FROM resource_records
)
SELECT *,
       CASE WHEN is_builtin THEN 'builtin' WHEN account IS NOT NULL THEN 'account'
            WHEN resource_id LIKE '/%' AND tenant != '' THEN 'tenant' END AS scope_type,
       CASE scope_type WHEN 'builtin' THEN 'builtin' WHEN 'account' THEN account WHEN 'tenant'
           THEN lower(tenant) END AS scope_id
FROM parts
