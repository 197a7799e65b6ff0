-- uses: bodies
WITH families AS (
    SELECT url, unnest(json_keys(doc, '$.families')) AS family, unnest(json_extract(doc, '$.families.*')) AS variants
    FROM bodies
),
elements AS (
    SELECT
        url,
        family,
        unnest(CASE WHEN json_array_length(variants) > 0
            THEN generate_series(1, json_array_length(variants)::BIGINT) ELSE [0] END)::INTEGER AS position,
        unnest(json_extract(variants, '$[*]')) AS element
    FROM families
)
SELECT * EXCLUDE (element), CASE WHEN json_type(element) = 'VARCHAR' THEN element ->> '$' END AS "variant" FROM elements
