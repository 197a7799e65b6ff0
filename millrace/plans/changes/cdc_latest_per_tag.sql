-- uses: changes
SELECT after.*, source.commit_lsn, source.change_lsn, updated_ts
FROM changes
WHERE after.sinMachID IS NOT NULL AND after.sinAnalogID IS NOT NULL
    AND source.commit_lsn IS NOT NULL AND source.change_lsn IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY after.sinMachID, after.sinAnalogID ORDER BY source.commit_lsn DESC, source.change_lsn DESC
) = 1
