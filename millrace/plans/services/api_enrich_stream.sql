-- uses: answered
SELECT
    request_id,
    make_timestamp(epoch_us(requested_at)) AS requested_at,
    fetched,
    doc IS NOT NULL AS is_json,
    CASE WHEN json_type(doc, '$.code') = 'VARCHAR' THEN doc ->> '$.code' END AS code,
    CASE WHEN json_type(doc, '$.product.title') = 'VARCHAR' THEN doc ->> '$.product.title' END AS title
FROM (SELECT *, CASE WHEN json_valid(response) THEN response END AS doc FROM answered)
