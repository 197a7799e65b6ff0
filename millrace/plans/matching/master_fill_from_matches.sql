-- uses: nearest_candidates
WITH offers AS (
    SELECT entity_id, count(*) AS n_records, list(attributes ORDER BY received_at DESC, record_id DESC) AS latest_first
    FROM nearest_candidates JOIN records USING (record_id)
    WHERE rank = 1 AND similarity_score >= 0.8
    GROUP BY entity_id
),
fills AS (
    SELECT *, list_transform(attributes, lambda own, i: CASE WHEN coalesce(trim(own, ' '), '') = ''
        THEN list_filter(latest_first, lambda offer: trim(offer[i], ' ') <> '')[1][i] END) AS taken
    FROM entities LEFT JOIN offers USING (entity_id)
)
SELECT
    entity_id,
    coalesce(taken[1], name) AS name,
    coalesce(taken[2], street) AS street,
    coalesce(taken[3], city) AS city,
    coalesce(taken[4], postcode) AS postcode,
    coalesce(taken[5], phone) AS phone,
    coalesce(n_records, 0) AS n_records,
    list_count(taken)::INTEGER AS n_filled
FROM fills
