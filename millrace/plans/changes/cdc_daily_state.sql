-- uses: machine_changes
SELECT
    state_date, after.sinMachID, after.sinAnalogID, after.blnEnabled, after.reaLastWriteValue, updated_ts,
    (state_date - updated_ts::DATE)::INTEGER AS idle_days
FROM (SELECT DISTINCT updated_ts::DATE AS state_date FROM machine_changes)
JOIN machine_changes ON updated_ts::DATE <= state_date
QUALIFY row_number() OVER (
    PARTITION BY state_date, after.sinMachID ORDER BY ts_ms DESC, source.change_lsn DESC NULLS LAST
) = 1
