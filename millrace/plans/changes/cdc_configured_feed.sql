-- uses: all_changes
SELECT
    source.db,
    after.sinMachID,
    after.vchAddress,
    payload ->> '$.after.vchFirmware' AS vchFirmware,
    CASE WHEN json_type(payload, '$.after.reaSlope') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (payload ->> '$.after.reaSlope')::DOUBLE END AS reaSlope,
    after.reaLastWriteValue,
    updated_ts,
    count(*) OVER of_key AS n_changes
FROM all_changes
WHERE origin = 'broker' AND after.sinMachID IS NOT NULL AND after.vchAddress IS NOT NULL
WINDOW of_key AS (PARTITION BY after.sinMachID, after.vchAddress)
QUALIFY ts_ms IS NOT NULL AND row_number() OVER (of_key ORDER BY ts_ms DESC NULLS LAST, source.change_lsn DESC NULLS LAST) = 1
