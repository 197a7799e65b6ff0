-- uses: hazard_rows, csv_rescued_values
SELECT
    file_path,
    CASE WHEN arrived_at < TIMESTAMPTZ '2024-03-08 00:00:00+00' THEN 1 ELSE 2 END AS loaded_in_run,
    count(*) AS n_bronze,
    count(rescued) AS n_rescued,
    count(OBJECTID) AS n_silver
FROM hazard_rows
JOIN (SELECT file_path, min(landed_at) AS arrived_at FROM landing_lines GROUP BY file_path) USING (file_path)
LEFT JOIN (SELECT DISTINCT file_path, line_no, true AS rescued FROM csv_rescued_values) USING (file_path, line_no)
GROUP BY ALL
