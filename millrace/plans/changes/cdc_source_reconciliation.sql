-- uses: identified_changes
WITH copies AS (
    SELECT
        db,
        date_trunc('hour', epoch_ms(min(source.ts_ms))) AS commit_hour,
        count(*) FILTER (origin = 'files') AS in_files,
        count(*) FILTER (origin = 'broker') AS in_broker,
        count(*) - count(DISTINCT origin) AS extra
    FROM identified_changes
    WHERE source.ts_ms IS NOT NULL
    GROUP BY db, commit_lsn, change_lsn, event_serial_no
)
SELECT
    db,
    commit_hour,
    count(*) FILTER (in_files > 0 AND in_broker > 0) AS n_both,
    count(*) FILTER (in_broker = 0) AS n_files_only,
    count(*) FILTER (in_files = 0) AS n_broker_only,
    sum(extra)::BIGINT AS n_extra_copies
FROM copies
GROUP BY ALL
