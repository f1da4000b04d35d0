WITH ids AS (
    SELECT given, regexp_extract(given, '(?s)^(.*/)?[\pZ\x09-\x0D\x85]*([^/]*?)[\pZ\x09-\x0D\x85]*$', ['head', 'tail'])
               AS id
    FROM (SELECT resource_id AS given FROM resource_records UNION SELECT resource.id FROM resource_records)
)
SELECT given,
       CASE WHEN regexp_full_match(regexp_replace(id.tail, '[[:xdigit:]]', '0', 'g'),
                                   '0{32}|0{8}(-0{4}){3}-0{12}|\{0{8}(-0{4}){3}-0{12}\}|\(0{8}(-0{4}){3}-0{12}\)')
            THEN coalesce(id.head, '') || trim(id.tail, '{}()')::UUID ELSE given END AS repaired
FROM ids
