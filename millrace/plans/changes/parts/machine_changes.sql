-- uses: changes
SELECT * FROM changes WHERE after.sinMachID IS NOT NULL AND ts_ms IS NOT NULL
