-- uses: changes
-- One row per line with both images and image field, with the typed values as text.
WITH images AS (
    SELECT line_id, op, after.sinMachID, to_json(before) AS old, to_json(after) AS new
    FROM changes
    WHERE before IS NOT NULL AND after IS NOT NULL
)
SELECT
    line_id, op, sinMachID,
    unnest(json_keys(new)) AS field,
    unnest(json_extract_string(old, '$.*')) AS old_value,
    unnest(json_extract_string(new, '$.*')) AS new_value
FROM images
