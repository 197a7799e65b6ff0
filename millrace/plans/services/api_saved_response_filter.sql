-- uses: answered
SELECT request_id, url, response FROM answered WHERE url = 'https://catalog.example/api/families/all'
