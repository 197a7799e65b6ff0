-- uses: entities
SELECT
    low.entity_id AS low_id,
    high.entity_id AS high_id,
    round(list_dot_product(low.vector, high.vector) / low.norm / high.norm, 6) AS similarity_score,
    low.metadata = high.metadata AS same_attributes
FROM entities low JOIN entities high ON low.entity_id < high.entity_id
WHERE similarity_score >= 0.9
