-- uses: bodies
WITH RECURSIVE nodes AS (
    SELECT url, '' AS path, '' AS pattern, doc AS node FROM bodies WHERE doc IS NOT NULL
    UNION ALL
    SELECT url, path || '/' || step, pattern || '/' || CASE WHEN in_array THEN '*' ELSE step END, child
    FROM (
        SELECT
            url, path, pattern, json_type(node) = 'ARRAY' AS in_array,
            unnest(list_transform(json_keys(node), lambda name: replace(replace(name, '~', '~0'), '/', '~1'))
                || range(json_array_length(node)::BIGINT)::VARCHAR[]) AS step,
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes
    )
)
SELECT
    url,
    path,
    pattern,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(json_type(node), 'NULL'))
    END AS kind,
    CASE WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
    CASE WHEN kind = 'number' THEN node::DOUBLE END AS number_value
FROM nodes
WHERE coalesce(len(json_keys(node)) + json_array_length(node), 0) = 0
UNION ALL
SELECT url, '', '', 'invalid', NULL, NULL FROM bodies WHERE doc IS NULL
