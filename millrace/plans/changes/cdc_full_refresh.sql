-- uses: changes
SELECT
    table_name,
    coalesce(op, 'none') AS op,
    refreshed,
    count(*) AS n_rows,
    min(updated_ts) AS first_ts,
    max(updated_ts) AS last_ts
FROM (VALUES ('resettable', true), ('protected', false)) targets(table_name, refreshed)
JOIN changes ON NOT refreshed OR landed_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
GROUP BY ALL
