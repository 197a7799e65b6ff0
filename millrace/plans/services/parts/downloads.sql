-- uses: answered
SELECT * FROM answered WHERE file_name IS NOT NULL QUALIFY request_id = max(request_id) OVER (PARTITION BY file_name)
