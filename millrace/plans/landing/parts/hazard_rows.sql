-- uses: flood_rows
SELECT
    file_path,
    line_no,
    line_text,
    flood.OBJECTID,
    flood.DFIRM_ID AS study,
    upper(trim(flood.FLD_ZONE, ' ')) AS "zone",
    flood.SFHA_TF = 'T' AS is_hazard,
    CASE WHEN flood.DEPTH < 0 THEN NULL WHEN flood.LEN_UNIT = 'Feet' THEN flood.DEPTH * 0.3048 ELSE flood.DEPTH END AS depth_m,
    flood.SHAPE_Area / 10000 AS hectares,
    MAP {
        'known_zone': "zone" IN ('A', 'AE', 'AH', 'AO', 'VE', 'X'),
        'positive_area': hectares > 0,
        'valid_object_id': flood.OBJECTID IS NOT NULL
    } AS results
FROM flood_rows
WHERE folder = 'incoming/flood'
