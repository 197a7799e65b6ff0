-- uses: csv_lines
SELECT DISTINCT folder, unnest(header) AS column_name FROM csv_lines WHERE NOT is_data AND folder <> 'downloaded'
