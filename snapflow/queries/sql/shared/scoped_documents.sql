WITH parts AS (
    SELECT *,
           coalesce(resource_home_tenant, home_tenant) AS tenant,
           nullif(regexp_extract(lower(resource_id), '^/accounts/([^/]+)', 1), '') AS account,
           regexp_extract(resource_id, '(?s)^(.*/)?[\pZ\x09-\x0D\x85]*([^/]*?)[\pZ\x09-\x0D\x85]*$', ['head', 'tail'])
               AS id
    FROM line_documents
)
SELECT *,
       CASE WHEN is_builtin THEN 'builtin' WHEN account IS NOT NULL THEN 'account'
            WHEN resource_id LIKE '/%' AND tenant != '' THEN 'tenant' END AS scope_type,
       CASE scope_type WHEN 'builtin' THEN 'builtin' WHEN 'account' THEN account WHEN 'tenant'
           THEN lower(tenant) END AS scope,
       ('0x' || left(md5(scope), 8))::BIGINT AS scope_hash,
       CASE WHEN regexp_full_match(regexp_replace(id.tail, '[[:xdigit:]]', '0', 'g'),
                                   '0{32}|0{8}(-0{4}){3}-0{12}|\{0{8}(-0{4}){3}-0{12}\}|\(0{8}(-0{4}){3}-0{12}\)')
            THEN coalesce(id.head, '') || trim(id.tail, '{}()')::UUID ELSE resource_id END AS repaired_id
FROM parts
