-- uses: flood_rows, csv_rescued_values
SELECT flood.*, _rescued_data
FROM flood_rows
LEFT JOIN (
    SELECT
        file_path,
        line_no,
        to_json(map_from_entries(list((column_name, raw_value) ORDER BY column_name)))::VARCHAR AS _rescued_data
    FROM csv_rescued_values
    GROUP BY ALL
) USING (file_path, line_no)
WHERE folder = 'incoming/flood'
