-- uses: hazard_rows
SELECT
    file_path, line_no, line_text, OBJECTID, "zone", hectares,
    array_to_string(list_filter(map_keys(results), lambda name: results[name] IS NOT TRUE), ',') AS failed_rules
FROM hazard_rows
WHERE failed_rules <> ''
