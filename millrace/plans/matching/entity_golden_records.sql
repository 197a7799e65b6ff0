-- uses: businesses, entity_clusters
WITH RECURSIVE members AS (SELECT * FROM businesses JOIN entity_clusters USING (side, doc_id)),
unmatched AS (SELECT * FROM members WHERE cluster_id IS NULL),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM unmatched one JOIN unmatched other
        ON round(list_dot_product(one.vector, other.vector) / one.norm / other.norm, 6) >= 0.9
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM unmatched
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id
),
named AS (
    SELECT *, coalesce('E-' || cluster_id, 'R-' || (SELECT min(origin) FROM reached WHERE doc_id = members.doc_id)) AS golden_id
    FROM members
),
tallies AS (
    SELECT golden_id, place, side, trim(attributes[place], ' ') AS value, count(*) AS n_votes, min(doc_id) AS least_id
    FROM named, range(1, 6) places(place)
    WHERE value <> ''
    GROUP BY ALL
),
winners AS (
    SELECT golden_id, map_from_entries(list((place, value))) AS chosen
    FROM (
        SELECT * FROM tallies
        QUALIFY row_number() OVER (PARTITION BY golden_id, place ORDER BY side, n_votes DESC, least_id) = 1
    )
    GROUP BY golden_id
)
SELECT
    golden_id, chosen[1] AS name, chosen[2] AS street, chosen[3] AS city, chosen[4] AS postcode, chosen[5] AS phone,
    count(*) FILTER (side = 'resolved') AS n_entities,
    count(*) FILTER (side = 'unresolved') AS n_records
FROM named LEFT JOIN winners USING (golden_id)
GROUP BY ALL
