WITH urls AS (SELECT DISTINCT trim(url, ' ') AS url FROM api_requests WHERE trim(url, ' ') <> ''),
runs AS (
    SELECT *, CASE WHEN status_code = 200 THEN CASE WHEN busy_calls < 3 THEN 1 WHEN busy_calls < 6 THEN 2 END END AS run
    FROM urls LEFT JOIN api_endpoints USING (url)
)
SELECT url, CASE run WHEN 1 THEN 1 ELSE 2 END AS n_runs, run AS fetched_in_run, CASE WHEN run > 0 THEN body END AS response
FROM runs
