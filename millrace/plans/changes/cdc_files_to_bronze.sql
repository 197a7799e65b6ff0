-- uses: changes
-- Without processed_ts and processed_dt.
SELECT after, before, op, source, ts_ms FROM changes
