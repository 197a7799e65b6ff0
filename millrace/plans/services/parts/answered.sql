-- Each request with what three tries at its trimmed URL bring.
SELECT
    request.*,
    nullif(trim(request.url, ' '), '') AS clean_url,
    busy_calls,
    status_code,
    coalesce(busy_calls < 3 AND status_code = 200, false) AS fetched,
    CASE WHEN fetched THEN body END AS response
FROM api_requests request
LEFT JOIN api_endpoints endpoint ON endpoint.url = nullif(trim(request.url, ' '), '')
