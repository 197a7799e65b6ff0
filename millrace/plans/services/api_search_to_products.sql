-- uses: bodies, product_responses
WITH RECURSIVE result_pages AS (SELECT * FROM bodies WHERE busy_calls < 3 AND json_type(doc, '$.results') = 'ARRAY'),
reached AS (
    SELECT trim(url, ' ') AS url FROM api_requests
    UNION
    SELECT doc ->> '$.next' FROM reached JOIN result_pages USING (url) WHERE json_type(doc, '$.next') = 'VARCHAR'
),
codes AS (
    SELECT hit ->> '$.code' AS code, count(*) AS n_hits
    FROM (SELECT unnest(json_extract(doc, '$.results[*]')) AS hit FROM result_pages SEMI JOIN reached USING (url))
    WHERE json_type(hit, '$.code') = 'VARCHAR'
    GROUP BY ALL
),
patterns(asked_no, pattern) AS (
    VALUES
        (1, 'https://pantry.example/api/v2/product/CODE.json'),
        (2, 'https://pantry.example/api/v1/product/CODE.json'),
        (3, 'https://pantry.example/api/v0/product/CODE.json'),
        (4, 'https://petfood.example/api/v3/product/CODE.json')
),
answers AS (
    SELECT codes.code, n_hits, asked_no, url, modified, title, brand, energy
    FROM codes CROSS JOIN patterns
    LEFT JOIN product_responses ON url = replace(pattern, 'CODE', codes.code) AND busy_calls < 3
)
SELECT * RENAME (asked_no AS n_asked) FROM answers
WHERE url IS NOT NULL OR asked_no = 4
QUALIFY asked_no = min(asked_no) OVER (PARTITION BY code)
