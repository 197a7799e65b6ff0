-- uses: pair_labels, ranked_pairs
SELECT k::INTEGER AS k, count(label) AS n_true, count(*) FILTER (rank <= k) AS n_found, n_found / nullif(n_true, 0) AS recall
FROM range(1, 11) depths(k)
LEFT JOIN pair_labels ON label
LEFT JOIN ranked_pairs USING (record_id, entity_id)
GROUP BY k
