-- uses: changes
SELECT
    coalesce(source.db || '.' || source."schema" || '.' || source."table", 'unrouted') AS route,
    count(*) AS n_rows,
    count(DISTINCT after.sinMachID) AS n_machines,
    min(updated_ts) AS first_ts,
    max(updated_ts) AS last_ts
FROM changes
GROUP BY ALL
