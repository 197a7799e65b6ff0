-- uses: changes
SELECT
    run_no,
    table_name,
    CASE table_name WHEN 'state' THEN count(DISTINCT after.sinMachID) ELSE count(line_id) END AS n_rows,
    count(DISTINCT after.sinMachID) AS n_machines,
    max(updated_ts) AS latest_ts
FROM (SELECT run_no, unnest(['bronze', 'silver', 'state']) AS table_name FROM (VALUES (1), (2), (3)) runs(run_no))
LEFT JOIN changes
    ON (run_no > 1 OR landed_at < TIMESTAMPTZ '2024-03-07 00:00:00+00')
    AND (table_name <> 'state' OR after.sinMachID IS NOT NULL AND ts_ms IS NOT NULL)
GROUP BY run_no, table_name
