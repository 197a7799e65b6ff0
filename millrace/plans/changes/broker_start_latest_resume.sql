-- uses: all_changes
SELECT
    partition_no,
    msg_offset,
    CASE WHEN appended_at < TIMESTAMPTZ '2024-03-13 12:00:00+00' THEN 1 ELSE 2 END AS run_no,
    op,
    ts_ms
FROM all_changes
WHERE appended_at >= TIMESTAMPTZ '2024-03-12 12:00:00+00'
