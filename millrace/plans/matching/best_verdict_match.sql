-- uses: verdict_validation, records, entities
WITH winners AS (
    SELECT * REPLACE (CASE status WHEN 'valid' THEN shown_score END AS shown_score)
    FROM verifier_replies JOIN verdict_validation USING (call_id)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY confidence_score DESC NULLS LAST, asked_no, call_id) = 1
),
named AS (
    SELECT * REPLACE ((
        SELECT first(entity_id ORDER BY asked_no, call_id)
        FROM verifier_replies shown
        WHERE shown.record_id = winners.record_id AND shown.shown_id = winners.document_id
    ) AS entity_id)
    FROM winners
)
SELECT record_id, entity_id, r.combined AS "from", e.combined AS "to", similarity_score, shown_score, confidence_score, reason
FROM named LEFT JOIN records r USING (record_id) LEFT JOIN entities e USING (entity_id)
