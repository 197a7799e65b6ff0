-- uses: csv_lines
-- Each non-empty cell of a data line with the types that it fits.
WITH spread AS (
    SELECT folder, file_path, line_no, unnest(header) AS header_name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS n
    FROM csv_lines
    WHERE is_data
)
SELECT *, coalesce(header_name, '_c' || (n - 1)) AS column_name, list_filter([
    CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS INTEGER) IS NOT NULL THEN 'int' END,
    CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL THEN 'bigint' END,
    CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'double' END,
    CASE WHEN TRY_CAST(cell AS DATE)::VARCHAR = cell AND len(cell) = 10 THEN 'date' END,
    CASE WHEN TRY_CAST(cell AS TIMESTAMP)::VARCHAR IN (cell, cell || ' 00:00:00') AND len(cell) IN (10, 19) THEN 'timestamp' END,
    CASE WHEN lower(cell) IN ('true', 'false') THEN 'boolean' END,
    'string'
], lambda name: name IS NOT NULL) AS fits
FROM spread
WHERE cell <> ''
