-- uses: machine_changes
SELECT
    line_id,
    after.sinMachID,
    make_timestamp(epoch_us(landed_at)) AS landed_at,
    updated_ts,
    max(updated_ts) OVER earlier AS newest_ts,
    max(ts_ms) OVER earlier - ts_ms AS behind_ms
FROM machine_changes
WINDOW earlier AS (
    PARTITION BY after.sinMachID ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY behind_ms > 0
