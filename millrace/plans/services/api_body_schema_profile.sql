-- uses: leaves
WITH hosted AS (SELECT lower(regexp_extract(url, '://([^/?]*)', 1)) AS host, * FROM leaves)
SELECT host, pattern, kind, count(*) AS n_values, count(DISTINCT url) AS n_bodies, n_host_bodies
FROM hosted JOIN (SELECT host, count(DISTINCT url) AS n_host_bodies FROM hosted GROUP BY host) USING (host)
GROUP BY ALL
