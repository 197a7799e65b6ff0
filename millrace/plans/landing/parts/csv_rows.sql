-- uses: csv_lines, csv_cells
-- Each data line with its cells by name: all of them, and those that are whole numbers, numbers, dates and booleans.
WITH named AS (
    SELECT
        file_path,
        line_no,
        map_from_entries(list((column_name, cell))) AS texts,
        map_from_entries(list((column_name, cell)) FILTER (list_contains(fits, 'bigint'))) AS wholes,
        map_from_entries(list((column_name, cell)) FILTER (list_contains(fits, 'double'))) AS numbers,
        map_from_entries(list((column_name, cell)) FILTER (list_contains(fits, 'date'))) AS dates,
        map_from_entries(list((column_name, cell)) FILTER (list_contains(fits, 'boolean'))) AS flags
    FROM csv_cells
    GROUP BY ALL
)
SELECT * EXCLUDE (cells, header) FROM csv_lines LEFT JOIN named USING (file_path, line_no) WHERE is_data
