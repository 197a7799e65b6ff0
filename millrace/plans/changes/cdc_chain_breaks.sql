-- uses: changes
WITH first_copies AS (
    SELECT affected.sinMachID, affected.sinAnalogID, source.change_lsn, op,
        json_extract_string(to_json(before), '$.*') AS old_values,
        json_extract_string(to_json(after), '$.*') AS new_values
    FROM changes
    WHERE affected.sinMachID IS NOT NULL AND affected.sinAnalogID IS NOT NULL AND source.change_lsn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY affected.sinMachID, affected.sinAnalogID, source.change_lsn ORDER BY line_id) = 1
),
paired AS (
    SELECT *, lag(change_lsn) OVER tag AS previous_lsn, lag(op) OVER tag AS previous_op, lag(new_values) OVER tag AS expected
    FROM first_copies
    WINDOW tag AS (PARTITION BY sinMachID, sinAnalogID ORDER BY change_lsn)
)
SELECT
    sinMachID, sinAnalogID, change_lsn, op, previous_lsn, previous_op,
    len(list_filter(range(1, 30), lambda i: old_values[i] IS DISTINCT FROM expected[i]))::INTEGER AS n_fields
FROM paired
WHERE previous_lsn IS NOT NULL AND n_fields > 0
