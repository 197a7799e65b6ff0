-- uses: all_changes
SELECT source.db, source.commit_lsn, source.change_lsn, source.event_serial_no, *
FROM all_changes
WHERE source.db || source.commit_lsn || source.change_lsn || source.event_serial_no IS NOT NULL
