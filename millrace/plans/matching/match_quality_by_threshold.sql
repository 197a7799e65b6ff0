-- uses: pair_labels, records, entities, verdict_validation
WITH scores AS (
    SELECT 'similarity' AS scorer, label, round(list_dot_product(r.vector, e.vector) / r.norm / e.norm, 6) AS score
    FROM pair_labels JOIN records r USING (record_id) JOIN entities e USING (entity_id)
    UNION ALL
    SELECT 'confidence', label, max(confidence_score)
    FROM pair_labels JOIN verifier_replies USING (record_id, entity_id) JOIN verdict_validation USING (call_id)
    GROUP BY record_id, entity_id, label
),
thresholds AS (
    SELECT scorer, unnest(range(0, 101, 5))::INTEGER AS threshold_pct FROM (VALUES ('similarity'), ('confidence')) s(scorer)
)
SELECT
    scorer,
    threshold_pct,
    count(*) FILTER (label AND score >= threshold_pct / 100) AS tp,
    count(*) FILTER (NOT label AND score >= threshold_pct / 100) AS fp,
    count(*) FILTER (label AND score < threshold_pct / 100) AS fn,
    count(*) FILTER (NOT label AND score < threshold_pct / 100) AS tn,
    tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall
FROM thresholds LEFT JOIN scores USING (scorer)
GROUP BY scorer, threshold_pct
