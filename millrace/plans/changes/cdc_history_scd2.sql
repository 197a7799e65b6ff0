-- uses: machine_changes
WITH versions AS (
    SELECT after.*, updated_ts AS valid_from
    FROM machine_changes
    QUALIFY row_number() OVER (PARTITION BY after.sinMachID, ts_ms ORDER BY source.change_lsn DESC NULLS LAST) = 1
)
SELECT *, lead(valid_from) OVER machine AS valid_to, lead(valid_from) OVER machine IS NULL AS is_current
FROM versions
WINDOW machine AS (PARTITION BY sinMachID ORDER BY valid_from)
