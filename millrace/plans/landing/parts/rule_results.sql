-- uses: hazard_rows, csv_pinned_schema_scan, csv_inferred_scan
-- Each row that a layer of a dev flow sees, with the result of each of that layer's rules.
WITH seen(layer, data_flow_id, results) AS (
    SELECT 'silver', '100', MAP {'valid_object_id': OBJECTID IS NOT NULL} FROM hazard_rows
    UNION ALL SELECT 'silver', '200', results FROM hazard_rows
    UNION ALL SELECT 'bronze', unnest(['100', '200']), MAP {} FROM hazard_rows
    UNION ALL SELECT 'bronze', '101', MAP {'valid_panel_id': PANEL_ID IS NOT NULL} FROM csv_pinned_schema_scan
    UNION ALL SELECT 'bronze', '300', MAP {} FROM csv_pinned_schema_scan
    UNION ALL SELECT unnest(['bronze', 'silver']), '201', MAP {} FROM csv_inferred_scan
    UNION ALL
    SELECT 'silver', '101', MAP {'recent': year(EFF_DATE) >= 2008, 'sane_scale': MAP_SCALE IS NULL OR MAP_SCALE > 0}
    FROM csv_pinned_schema_scan
    WHERE PANEL_ID IS NOT NULL
)
SELECT *, len(list_filter(map_values(results), lambda passed: passed IS NOT TRUE)) AS n_broken FROM seen
