WITH RECURSIVE $good_polls, $polled_rows,
nodes AS (
    SELECT poll_id, polled_at, NULL::VARCHAR AS path, element AS node FROM elements WHERE json_type(element) = 'OBJECT'
    UNION ALL
    SELECT poll_id, polled_at,
        CASE WHEN is_array THEN path || '[]' ELSE concat_ws('.', path, key) END, child
    FROM (
        SELECT poll_id, polled_at, path, json_type(node) = 'ARRAY' AS is_array, unnest(json_keys(node)) AS key,
            unnest(CASE WHEN is_array THEN json_extract(node, '$[*]') ELSE json_extract(node, '$.*') END) AS child
        FROM nodes
    )
)
SELECT path,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT poll_id) AS polls, min(polled_at) AS first_polled_at
FROM nodes
WHERE path IS NOT NULL
GROUP BY ALL
