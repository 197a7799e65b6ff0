-- uses: changes
-- Without the random key.
SELECT text AS value, op, ts_ms FROM changes
