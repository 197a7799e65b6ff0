-- uses: master_duplicate_pairs, nearest_candidates
WITH RECURSIVE links AS (
    SELECT unnest([low_id, high_id]) AS entity_id, unnest([high_id, low_id]) AS other_id FROM master_duplicate_pairs
),
reached AS (
    SELECT entity_id, entity_id AS origin FROM resolved_entities
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (entity_id) WHERE origin < other_id
),
components AS (SELECT entity_id, min(origin) AS cluster_id FROM reached GROUP BY entity_id),
members AS (
    SELECT 'resolved' AS side, entity_id AS doc_id, cluster_id FROM components
    UNION ALL
    SELECT 'unresolved', record_id, cluster_id
    FROM unresolved_records
    LEFT JOIN (SELECT * FROM nearest_candidates WHERE rank = 1 AND similarity_score >= 0.8) USING (record_id)
    LEFT JOIN components USING (entity_id)
)
SELECT
    *,
    count(*) FILTER (side = 'resolved') OVER together AS n_entities,
    count(*) FILTER (side = 'unresolved') OVER together AS n_records
FROM members
WINDOW together AS (PARTITION BY cluster_id, CASE WHEN cluster_id IS NULL THEN doc_id END)
