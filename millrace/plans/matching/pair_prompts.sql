-- uses: records, entities
-- Without prompt.
SELECT DISTINCT call_id, record_id, entity_id, shown_id, shown_score, r.metadata AS entity_1, e.metadata AS entity_2
FROM verifier_replies JOIN records r USING (record_id) JOIN entities e USING (entity_id)
