-- uses: csv_rows
SELECT folder, file_path, line_no, landed_at, line_text, {
    OBJECTID: wholes['OBJECTID']::BIGINT, DFIRM_ID: texts['DFIRM_ID'], VERSION_ID: texts['VERSION_ID'],
    FLD_AR_ID: texts['FLD_AR_ID'], STUDY_TYP: texts['STUDY_TYP'], FLD_ZONE: texts['FLD_ZONE'],
    ZONE_SUBTY: texts['ZONE_SUBTY'], SFHA_TF: texts['SFHA_TF'], STATIC_BFE: numbers['STATIC_BFE']::DOUBLE,
    V_DATUM: texts['V_DATUM'], DEPTH: numbers['DEPTH']::DOUBLE, LEN_UNIT: texts['LEN_UNIT'],
    VELOCITY: numbers['VELOCITY']::DOUBLE, VEL_UNIT: texts['VEL_UNIT'], DUAL_ZONE: texts['DUAL_ZONE'],
    SOURCE_CIT: texts['SOURCE_CIT'], GFID: texts['GFID'], esri_symbology: texts['esri_symbology'],
    GlobalID: texts['GlobalID'], SHAPE_Length: numbers['SHAPE_Length']::DOUBLE, SHAPE_Area: numbers['SHAPE_Area']::DOUBLE
} AS flood
FROM csv_rows
WHERE folder IN ('incoming/flood', 'downloaded')
