-- uses: leaves
SELECT * EXCLUDE (pattern) FROM leaves
