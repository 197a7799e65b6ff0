-- uses: csv_columns, csv_cells
-- With the true n_distinct, which the job estimates.
SELECT
    folder,
    column_name,
    count(cell) AS n_values,
    any_value(n_lines) - count(cell) AS n_missing,
    coalesce(max(len(cell)), 0)::INTEGER AS max_length,
    count(DISTINCT cell) AS n_distinct
FROM csv_columns
JOIN (SELECT folder, count(*) FILTER (is_data) AS n_lines FROM csv_lines GROUP BY folder) USING (folder)
LEFT JOIN csv_cells USING (folder, column_name)
GROUP BY ALL
