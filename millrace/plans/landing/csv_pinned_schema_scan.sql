-- uses: csv_rows
SELECT
    wholes['PANEL_ID']::BIGINT AS PANEL_ID,
    texts['DFIRM_ID'] AS DFIRM_ID,
    texts['COUNTY_CODE'] AS COUNTY_CODE,
    texts['Panel Type'] AS panel_type,
    dates['EFF_DATE']::DATE AS EFF_DATE,
    TRY_CAST(wholes['MAP_SCALE'] AS INTEGER) AS MAP_SCALE,
    flags['PRINTED']::BOOLEAN AS PRINTED
FROM csv_rows
WHERE folder = 'incoming/panels'
