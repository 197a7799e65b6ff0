-- uses: changes
SELECT line_id, file_name, sender, line_text, CASE
    WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
    WHEN NOT json_valid(line_text) THEN 'not_json'
    WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
    WHEN ts_ms IS NULL THEN 'no_time'
    WHEN after.sinMachID IS NULL AND before.sinMachID IS NULL THEN 'no_key'
END AS reason
FROM change_lines JOIN changes USING (line_id)
WHERE reason IS NOT NULL
