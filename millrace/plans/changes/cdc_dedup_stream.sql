-- uses: identified_changes
SELECT DISTINCT ON (db, commit_lsn, change_lsn, event_serial_no)
    db, commit_lsn, change_lsn, event_serial_no, op,
    affected.sinMachID, affected.sinAnalogID, after.reaLastWriteValue, updated_ts
FROM identified_changes
