-- uses: image_fields
SELECT
    line_id,
    field,
    sinMachID,
    CASE WHEN field <> 'reaLastWriteValue' THEN old_value END AS old_text,
    CASE WHEN field <> 'reaLastWriteValue' THEN new_value END AS new_text,
    CASE WHEN field = 'reaLastWriteValue' THEN old_value::DOUBLE END AS old_number,
    CASE WHEN field = 'reaLastWriteValue' THEN new_value::DOUBLE END AS new_number
FROM image_fields
WHERE op = 'u' AND old_value IS DISTINCT FROM new_value
