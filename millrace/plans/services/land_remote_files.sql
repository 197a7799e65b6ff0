-- uses: downloads
-- Without path and error.
SELECT
    file_name,
    request_id,
    url,
    fetched AS landed,
    CASE WHEN fetched THEN strlen(coalesce(response, '')) END AS n_bytes,
    CASE WHEN fetched THEN sha256(coalesce(response, '')) END AS sha256
FROM downloads
