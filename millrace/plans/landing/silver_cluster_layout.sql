-- uses: spec_silver_refine
-- Without file_no.
SELECT OBJECTID, count(*) AS n_rows FROM spec_silver_refine GROUP BY ALL
