-- uses: csv_rows
SELECT
    texts['gauge_id']::INTEGER AS gauge_id,
    texts['reading_no']::BIGINT AS reading_no,
    texts['county_code']::INTEGER AS county_code,
    texts['read_at']::TIMESTAMP AS read_at,
    texts['service_date']::DATE AS service_date,
    texts['stage']::DOUBLE AS stage,
    texts['discharge']::DOUBLE AS discharge,
    texts['verified']::BOOLEAN AS verified,
    texts['remark'] AS remark,
    texts['spare'] AS spare
FROM csv_rows
WHERE folder = 'incoming/gauges'
