-- uses: csv_cells, pinned_columns
SELECT
    file_path,
    line_no,
    column_name,
    CASE WHEN header_name IS NULL THEN 'surplus' WHEN data_type IS NULL THEN 'unknown_column' ELSE 'misfit' END AS cause,
    cell AS raw_value
FROM csv_cells LEFT JOIN pinned_columns USING (folder, column_name)
WHERE folder IN ('incoming/flood', 'incoming/panels') AND list_contains(fits, data_type) IS NOT TRUE
