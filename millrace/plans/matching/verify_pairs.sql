-- uses: nearest_candidates
-- Without reason.
SELECT record_id, entity_id, entity_id::VARCHAR AS document_id, similarity_score, len(list_filter(
    range(1, 6), lambda i: nullif(lower(trim(r.attributes[i], ' ')), '') = lower(trim(e.attributes[i], ' '))
)) / 5 AS confidence_score
FROM nearest_candidates JOIN records r USING (record_id) JOIN entities e USING (entity_id)
