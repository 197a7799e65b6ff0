-- uses: rule_results
SELECT
    layer,
    data_flow_id,
    rule_name,
    count(*) AS n_checked,
    count(*) FILTER (passed IS NOT TRUE) AS n_failed,
    count(*) FILTER (passed IS NULL) AS n_null,
    count(*) FILTER (passed IS NOT TRUE AND n_broken = 1) AS n_only
FROM (SELECT *, unnest(map_keys(results)) AS rule_name, unnest(map_values(results)) AS passed FROM rule_results)
GROUP BY ALL
