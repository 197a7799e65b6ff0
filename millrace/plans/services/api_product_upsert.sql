-- uses: product_responses
SELECT * EXCLUDE (busy_calls) FROM product_responses
QUALIFY row_number() OVER (PARTITION BY code ORDER BY modified DESC NULLS LAST, url DESC) = 1
