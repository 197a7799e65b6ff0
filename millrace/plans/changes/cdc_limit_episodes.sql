-- uses: machine_changes
WITH readings AS (
    SELECT after.sinMachID, after.sinAnalogID, updated_ts, after.reaLastWriteValue AS value, list_transform(
        [after.reaLimitHi, after.reaLimitLo],
        lambda text: TRY_CAST(regexp_extract(text, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
    ) AS limits
    FROM machine_changes
    WHERE after.sinAnalogID IS NOT NULL AND after.reaLastWriteValue IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY after.sinMachID, after.sinAnalogID, ts_ms ORDER BY source.change_lsn DESC NULLS LAST) = 1
),
sided AS (SELECT *, CASE WHEN value > limits[1] THEN 'high' WHEN value < limits[2] THEN 'low' END AS side FROM readings),
islands AS (
    SELECT
        *,
        lead(updated_ts) OVER of_tag AS next_ts,
        row_number() OVER of_tag - row_number() OVER (PARTITION BY sinMachID, sinAnalogID, side ORDER BY updated_ts) AS run
    FROM sided
    WINDOW of_tag AS (PARTITION BY sinMachID, sinAnalogID ORDER BY updated_ts)
)
SELECT
    sinMachID,
    sinAnalogID,
    min(updated_ts) AS started_ts,
    arg_max_null(next_ts, updated_ts) AS ended_ts,
    side,
    count(*) AS n_readings,
    CASE side WHEN 'high' THEN max(value) ELSE min(value) END AS peak_value
FROM islands
WHERE side IS NOT NULL
GROUP BY sinMachID, sinAnalogID, side, run
