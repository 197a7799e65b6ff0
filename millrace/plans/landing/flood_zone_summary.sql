-- uses: flood_latest_upsert
SELECT
    coalesce(DFIRM_ID, '') AS study,
    coalesce(upper(trim(FLD_ZONE, ' ')), '') AS "zone",
    count(*) AS n_objects,
    count(*) FILTER (SFHA_TF = 'T') AS n_hazard,
    sum(SHAPE_Area::VARCHAR::DECIMAL(38, 12))::VARCHAR::DOUBLE AS total_area
FROM flood_latest_upsert
GROUP BY ALL
