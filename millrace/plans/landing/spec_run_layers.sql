-- uses: rule_results, onboard_flow_specs
SELECT
    layer,
    data_flow_id,
    data_flow_group,
    target,
    count(n_broken) AS n_in,
    count(*) FILTER (n_broken > 0) AS n_dropped,
    count(*) FILTER (n_broken = 0) AS n_out
FROM onboard_flow_specs LEFT JOIN rule_results USING (layer, data_flow_id)
GROUP BY ALL
