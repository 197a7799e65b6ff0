-- uses: answered
WITH last_tries AS (
    SELECT *, CASE
        WHEN clean_url IS NULL THEN NULL
        WHEN busy_calls IS NULL THEN 404
        WHEN busy_calls >= 3 THEN 503
        ELSE status_code
    END AS status
    FROM answered
)
SELECT
    request_id,
    CASE
        WHEN clean_url IS NULL THEN 'no_url' WHEN fetched THEN 'ok' WHEN status IS NULL THEN 'timeout' ELSE 'http_error'
    END AS outcome,
    CASE WHEN clean_url IS NULL THEN 0 WHEN status < 500 THEN coalesce(busy_calls, 0) + 1 ELSE 3 END AS tries,
    status,
    CASE WHEN fetched THEN coalesce(strlen(response), 0) END AS n_bytes
FROM last_tries
