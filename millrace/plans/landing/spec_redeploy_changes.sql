-- uses: spec_run_layers, csv_pinned_schema_scan, hazard_rows
-- The update lifts the bronze rule of flow 101, which renews its silver table too, and adds flow 500.
WITH renewed(layer, data_flow_id, n_rows) AS (
    SELECT 'bronze', '101', count(*) FROM csv_pinned_schema_scan
    UNION ALL
    SELECT 'silver', '101', count(*) FROM csv_pinned_schema_scan WHERE year(EFF_DATE) >= 2008 AND coalesce(MAP_SCALE, 1) > 0
)
SELECT
    layer,
    data_flow_id,
    target,
    CASE WHEN n_rows IS NULL THEN 'kept' ELSE 'rebuilt' END AS action,
    n_out AS n_before,
    coalesce(n_rows, n_out) AS n_after
FROM spec_run_layers LEFT JOIN renewed USING (layer, data_flow_id)
UNION ALL
SELECT 'bronze', '500', 'dev_bronze.bronze_flood_archive', 'created', NULL, count(OBJECTID) FROM hazard_rows
