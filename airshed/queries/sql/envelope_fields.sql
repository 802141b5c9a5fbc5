-- Every field of every readable line, to any depth, with its keys from the top and the kind of its value.
WITH RECURSIVE fields AS (
    SELECT line_id, run_date, []::VARCHAR[] AS keys, doc::JSON AS value FROM ${parsed_lines} WHERE readable
    UNION ALL
    SELECT line_id, run_date, list_append(keys, key), value -> ('/' || replace(replace(key, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM fields WHERE json_type(value) = 'OBJECT')
)
SELECT line_id, run_date, keys,
       CASE coalesce(json_type(value), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
FROM fields
