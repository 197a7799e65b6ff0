-- uses: downloads
-- The split lines of the landed files and, in the folder 'downloaded', of the downloads.
WITH downloaded AS (
    SELECT file_name, regexp_split_to_array(response, '\r?\n') AS texts FROM downloads WHERE response IS NOT NULL
),
texts AS (
    SELECT regexp_extract(file_path, '^(.*)/', 1) AS folder, file_path, line_no, landed_at, line_text FROM landing_lines
    UNION ALL
    SELECT 'downloaded', file_name, generate_subscripts(texts, 1), NULL, unnest(texts) FROM downloaded
),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    ) AS cells
    FROM texts
)
SELECT *, first_value(cells) OVER file AS header, line_no > min(line_no) OVER file AND line_text <> '' AS is_data
FROM split
WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
