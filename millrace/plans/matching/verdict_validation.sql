WITH calls AS (
    SELECT DISTINCT *, CASE WHEN json_valid(reply) THEN reply END AS doc FROM verifier_replies
),
judged AS (
    SELECT *, CASE
        WHEN reply IS NULL THEN 'no_reply'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN (
            json_type(doc, '$.document_id') = 'VARCHAR'
            AND json_type(doc, '$.reason') = 'VARCHAR'
            AND json_type(doc, '$.similarity_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(doc, '$.confidence_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ) IS NOT TRUE THEN 'bad_field'
        WHEN TRY_CAST(doc ->> 'confidence_score' AS DOUBLE) NOT BETWEEN 0 AND 1 THEN 'out_of_range'
        ELSE 'valid'
    END AS status, CASE status WHEN 'valid' THEN doc END AS verdict
    FROM calls
)
SELECT
    call_id,
    status,
    verdict ->> 'document_id' AS document_id,
    (verdict ->> 'similarity_score')::DOUBLE AS similarity_score,
    (verdict ->> 'confidence_score')::DOUBLE AS confidence_score,
    verdict ->> 'reason' AS reason,
    document_id = shown_id AS id_echoed
FROM judged
