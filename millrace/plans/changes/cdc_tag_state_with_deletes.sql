-- uses: changes
SELECT after.*, updated_ts
FROM changes
WHERE affected.sinMachID IS NOT NULL AND affected.sinAnalogID IS NOT NULL AND ts_ms IS NOT NULL
QUALIFY op IS DISTINCT FROM 'd' AND row_number() OVER (
    PARTITION BY affected.sinMachID, affected.sinAnalogID
    ORDER BY ts_ms DESC, source.change_lsn DESC NULLS LAST, op IS DISTINCT FROM 'd'
) = 1
