-- uses: bodies
SELECT
    doc ->> '$.code' AS code,
    url,
    busy_calls,
    TRY_CAST(regexp_extract((doc -> '$.product.modified')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS modified,
    CASE WHEN json_type(doc, '$.product.title') = 'VARCHAR' THEN doc ->> '$.product.title' END AS title,
    CASE WHEN json_type(doc, '$.product.brand') = 'VARCHAR' THEN doc ->> '$.product.brand' END AS brand,
    TRY_CAST(regexp_extract(doc ->> '$.product.nutrients.energy', '^[-+.0-9eE]+$') AS DOUBLE) AS energy,
    CASE WHEN json_type(doc, '$.product.ingredients') = 'ARRAY'
        THEN json_array_length(doc, '$.product.ingredients')::INTEGER END AS n_ingredients
FROM bodies
WHERE json_type(doc, '$.code') = 'VARCHAR' AND json_type(doc, '$.product') = 'OBJECT'
