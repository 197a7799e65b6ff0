-- uses: changes
-- With all lags in order in place of the estimated quantiles.
SELECT
    source.db,
    make_timestamp(epoch_us(landed_at))::DATE AS landed_date,
    count(*) AS n_lines,
    list_sort(list(epoch_ms(landed_at) - source.ts_ms)) AS lags,
    max(epoch_ms(landed_at) - source.ts_ms) AS max_lag_ms
FROM changes
WHERE source.db IS NOT NULL AND source.ts_ms IS NOT NULL
GROUP BY ALL
