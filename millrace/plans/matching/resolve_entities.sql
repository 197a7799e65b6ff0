-- uses: records, entities, entity_text_vectors
-- Without reason.
WITH slots AS (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY side, doc_id)) AS norm FROM entity_text_vectors),
cosines AS (
    SELECT r.doc_id AS record_id, e.doc_id AS entity_id, round(sum(r.weight * e.weight) / any_value(r.norm * e.norm), 6) AS cosine
    FROM slots r JOIN slots e ON r.slot = e.slot AND r.side = 'unresolved' AND e.side = 'resolved'
    GROUP BY ALL
    UNION ALL
    SELECT record_id, unnest((SELECT min(entity_id, 3) FROM entities)), 0 FROM records
),
candidates AS (
    SELECT record_id, entity_id, max(cosine) AS similarity_score
    FROM cosines
    GROUP BY record_id, entity_id
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY similarity_score DESC, entity_id) <= 3
),
judged AS (
    SELECT record_id, entity_id, r.combined AS "from", e.combined AS "to", similarity_score, len(list_filter(
        e.attributes, lambda value, i: nullif(lower(trim(r.attributes[i], ' ')), '') = lower(trim(value, ' '))
    )) / 5 AS confidence_score
    FROM records r LEFT JOIN candidates USING (record_id) LEFT JOIN entities e USING (entity_id)
)
SELECT * FROM judged
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY confidence_score DESC, similarity_score DESC, entity_id) = 1
