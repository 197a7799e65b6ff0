-- uses: all_changes
SELECT * FROM all_changes WHERE origin = 'files'
