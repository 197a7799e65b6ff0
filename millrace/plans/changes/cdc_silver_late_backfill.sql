-- uses: identified_changes
WITH copies AS (
    SELECT
        updated_ts::DATE AS event_date,
        (db, commit_lsn, change_lsn, event_serial_no) AS change,
        landed_at < TIMESTAMPTZ '2024-03-10 00:00:00+00' AS early
    FROM identified_changes
    WHERE origin = 'files' AND ts_ms IS NOT NULL
),
days AS (
    SELECT
        event_date,
        count(DISTINCT change) FILTER (early) AS n_before,
        count(*) FILTER (NOT early) AS n_offered,
        count(DISTINCT change) AS n_after
    FROM copies
    GROUP BY ALL
)
SELECT event_date, n_before, n_after - n_before AS n_inserted, n_offered - n_after + n_before AS n_skipped, n_after
FROM days
