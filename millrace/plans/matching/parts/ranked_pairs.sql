-- uses: records, entities
-- The ten nearest entities of each record, by brute force.
WITH scored AS (
    SELECT record_id, entity_id, round(list_dot_product(r.vector, e.vector) / r.norm / e.norm, 6) AS similarity_score
    FROM records r JOIN entities e ON len(r.vector) = len(e.vector)
)
SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY similarity_score DESC, entity_id)::INTEGER AS rank
FROM scored
QUALIFY rank <= 10
