-- uses: bodies
WITH RECURSIVE result_pages AS (
    SELECT
        url,
        json_array_length(doc, '$.results')::BIGINT AS n_results,
        CASE WHEN json_type(doc, '$.next') = 'VARCHAR' THEN doc ->> '$.next' END AS next_url
    FROM bodies
    WHERE busy_calls < 3 AND json_type(doc, '$.results') = 'ARRAY'
),
walks AS (
    SELECT [url] AS visited, n_results, next_url FROM result_pages WHERE url IN (SELECT trim(url, ' ') FROM api_requests)
    UNION ALL
    SELECT list_append(visited, page.url), walks.n_results + page.n_results, page.next_url
    FROM walks JOIN result_pages page ON page.url = walks.next_url
    WHERE NOT list_contains(visited, page.url)
)
SELECT
    visited[1] AS start_url,
    len(visited) AS n_pages,
    n_results,
    visited[-1] AS last_url,
    CASE WHEN next_url IS NULL THEN 'end' WHEN list_contains(visited, next_url) THEN 'loop' ELSE 'failed' END AS stop_reason
FROM walks
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY visited[1])
