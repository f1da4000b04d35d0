SELECT * EXCLUDE (j), j -> 'resource' ->> 'id' AS nested_id, j -> 'resource' ->> 'name' AS nested_name
FROM line_documents
