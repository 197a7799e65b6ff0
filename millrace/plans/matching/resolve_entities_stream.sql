-- uses: verify_pairs
SELECT record_id, make_timestamp(epoch_us(received_at)) AS received_at, entity_id, rank, similarity_score, confidence_score
FROM unresolved_records LEFT JOIN (SELECT * FROM verify_pairs NATURAL JOIN nearest_candidates) USING (record_id)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY confidence_score DESC, rank) = 1
