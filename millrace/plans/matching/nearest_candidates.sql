-- uses: ranked_pairs
SELECT record_id, rank, entity_id, similarity_score FROM ranked_pairs WHERE rank <= 3
