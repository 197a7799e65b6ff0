-- uses: nearest_candidates
SELECT record_id, rank, entity_id, similarity_score,
    CASE WHEN is_old THEN row_number() OVER (PARTITION BY record_id, is_old ORDER BY rank)::INTEGER END AS previous_rank
FROM nearest_candidates
JOIN (SELECT entity_id, added_at < TIMESTAMPTZ '2024-03-01 00:00:00+00' AS is_old FROM resolved_entities) USING (entity_id)
