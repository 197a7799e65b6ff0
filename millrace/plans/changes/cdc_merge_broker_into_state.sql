-- uses: all_changes
SELECT
    after.*,
    updated_ts,
    CASE
        WHEN origin = 'files' THEN 'kept'
        WHEN bool_or(origin = 'files') OVER (PARTITION BY after.sinMachID) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM all_changes
WHERE after.sinMachID IS NOT NULL AND ts_ms IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY after.sinMachID ORDER BY ts_ms DESC, source.change_lsn DESC NULLS LAST, origin = 'broker'
) = 1
