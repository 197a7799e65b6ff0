-- uses: answered
SELECT request_id, url, response FROM answered
