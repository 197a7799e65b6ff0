-- uses: changes
-- Without processed_ts.
WITH flat AS (
    SELECT source.name, source.db, source."schema", source."table", unnest(after), updated_ts, list_transform(
        json_extract(payload, ['$.after.reaOffset', '$.after.reaSlope', '$.after.reaValThresh']),
        lambda value: CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END
    ) AS numbers
    FROM changes
)
SELECT * EXCLUDE (numbers) REPLACE (numbers[1] AS reaOffset, numbers[2] AS reaSlope, numbers[3] AS reaValThresh)
FROM flat
