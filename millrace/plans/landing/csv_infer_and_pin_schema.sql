-- uses: csv_columns, csv_cells
SELECT
    folder,
    column_name,
    coalesce(list_reduce(list(DISTINCT fits), lambda common, more: list_filter(common, lambda name: name IN more))[1], 'string') AS data_type,
    count(cell) AS n_values
FROM csv_columns LEFT JOIN csv_cells USING (folder, column_name)
GROUP BY folder, column_name
