-- uses: all_changes
-- Without processed_ts.
SELECT source.name, source.db, source."schema", source."table", unnest(after), updated_ts
FROM all_changes
WHERE origin = 'broker'
