-- uses: machine_changes
-- Without processed_ts.
SELECT source.name, source.db, source."schema", source."table", after.*, updated_ts
FROM machine_changes
QUALIFY row_number() OVER (PARTITION BY after.sinMachID ORDER BY ts_ms DESC, source.change_lsn DESC NULLS LAST) = 1
