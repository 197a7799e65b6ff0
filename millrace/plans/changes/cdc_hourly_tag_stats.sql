-- uses: machine_changes
SELECT
    date_trunc('hour', updated_ts) AS hour_start,
    after.sinMachID,
    after.sinAnalogID,
    count(*) AS n_events,
    count(after.reaLastWriteValue) AS n_values,
    min(after.reaLastWriteValue) AS min_value,
    max(after.reaLastWriteValue) AS max_value,
    avg(after.reaLastWriteValue) AS avg_value
FROM machine_changes
WHERE after.sinAnalogID IS NOT NULL
GROUP BY ALL
