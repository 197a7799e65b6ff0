-- uses: csv_lines
WITH flood AS (
    SELECT *, list_transform(header, lambda name: lower(name)) AS names, min(landed_at) OVER (PARTITION BY file_path) AS arrived_at
    FROM csv_lines
    WHERE folder = 'incoming/flood'
),
seen AS (SELECT * FROM flood, (VALUES (1), (2)) runs(run_no) WHERE run_no = 2 OR arrived_at = (SELECT min(landed_at) FROM flood)),
known AS (SELECT DISTINCT run_no, unnest(names) AS column_name FROM seen),
placed AS (
    SELECT run_no, column_name, is_data, CASE WHEN is_data THEN nullif(cells[list_position(names, column_name)], '') END AS cell
    FROM known JOIN seen USING (run_no)
    WHERE column_name <> ''
)
SELECT run_no, column_name, count(*) FILTER (is_data) AS n_rows, count(cell) AS n_values, min(cell) AS min_value, max(cell) AS max_value
FROM placed
GROUP BY ALL
