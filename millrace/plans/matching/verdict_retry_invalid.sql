-- uses: verdict_validation, records, entities
WITH second_answers AS (
    SELECT DISTINCT call_id, shown_id, len(list_filter(
        range(1, 6), lambda i: nullif(lower(trim(r.attributes[i], ' ')), '') = lower(trim(e.attributes[i], ' '))
    )) / 5 AS agreement
    FROM verifier_replies JOIN records r USING (record_id) JOIN entities e USING (entity_id)
    WHERE call_id IN (SELECT call_id FROM verdict_validation WHERE status <> 'valid')
)
SELECT
    call_id,
    CASE WHEN agreement IS NULL THEN 1 ELSE 2 END AS n_asks,
    CASE WHEN agreement IS NULL THEN status ELSE 'valid' END AS status,
    coalesce(shown_id, document_id) AS document_id,
    coalesce(agreement, confidence_score) AS confidence_score
FROM verdict_validation LEFT JOIN second_answers USING (call_id)
