-- uses: answered
SELECT clean_url AS url, response AS content, (row_number() OVER (ORDER BY request_id) - 1)::VARCHAR AS "partition"
FROM answered
WHERE clean_url IS NOT NULL
