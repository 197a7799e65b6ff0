-- uses: csv_lines, pinned_columns
WITH files AS (
    SELECT
        folder,
        file_path,
        header,
        count(*) FILTER (is_data) AS n_lines,
        count(*) FILTER (is_data AND len(cells) < len(header)) AS n_short,
        count(*) FILTER (is_data AND len(cells) > len(header)) AS n_long
    FROM csv_lines
    GROUP BY ALL
)
SELECT
    file_path,
    array_to_string(list_filter(declared, lambda name: name NOT IN header), ',') AS missing_columns,
    array_to_string(list_filter(header, lambda name: name NOT IN declared), ',') AS extra_columns,
    list_filter(declared, lambda name: name IN header) <> list_filter(header, lambda name: name IN declared) AS reordered,
    n_lines,
    n_short,
    n_long
FROM files JOIN (SELECT folder, list(column_name ORDER BY place) AS declared FROM pinned_columns GROUP BY folder) USING (folder)
