SELECT url, busy_calls, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_endpoints WHERE status_code = 200
