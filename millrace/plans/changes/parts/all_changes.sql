-- The parsed messages of the files and of the broker topic. Image values that misfit their type are left out.
WITH messages AS (
    SELECT 'files' AS origin, line_id, landed_at, line_text AS text FROM change_lines
    UNION ALL BY NAME
    SELECT 'broker' AS origin, partition_no, msg_offset, appended_at, TRY(decode(msg_value)) AS text
    FROM broker_records
    WHERE topic = 'plant.analog'
),
payloads AS (
    SELECT *, CASE WHEN json_valid(text) THEN json_extract(text, '$.payload') END AS payload FROM messages
),
blocks AS (
    SELECT *, list_transform(
        [payload, payload -> 'after', payload -> 'before', payload -> 'source'],
        lambda block: CASE WHEN json_type(block) = 'OBJECT' THEN to_json(map_from_entries(list_filter(
            map_entries(block::MAP(VARCHAR, JSON)),
            lambda e: CASE
                WHEN e.key = 'reaLastWriteValue' THEN json_type(e.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                WHEN regexp_matches(e.key, '^(bln|int|sin|reaOffset|reaSlope|reaValThresh|ts_ms|event_serial_no)')
                    THEN json_type(e.value) IN ('BIGINT', 'UBIGINT')
                ELSE true END
        ))) END
    ) AS fitting
    FROM payloads
),
typed AS (
    SELECT
        * EXCLUDE (fitting),
        payload ->> 'op' AS op,
        TRY_CAST(fitting[1] ->> 'ts_ms' AS BIGINT) AS ts_ms,
        list_transform(fitting[2:3], lambda image: from_json(image, '{
            "blnChangeThresh": "BIGINT", "blnDropNonPrint": "BIGINT", "blnEnabled": "BIGINT",
            "blnIgnoreBlank": "BIGINT", "blnTrim": "BIGINT", "intColor": "BIGINT", "intLastTime": "BIGINT",
            "intLineStyle": "BIGINT", "intPlottingMethod": "BIGINT", "intPointType": "BIGINT",
            "intTimeThresh": "BIGINT", "nvcLastWriteValue": "VARCHAR", "reaLastWriteValue": "DOUBLE",
            "reaLimitHi": "VARCHAR", "reaLimitLo": "VARCHAR", "reaOffset": "BIGINT", "reaSlope": "BIGINT",
            "reaValThresh": "BIGINT", "sinAnalogID": "BIGINT", "sinAnalogOrder": "BIGINT", "sinDataType": "BIGINT",
            "sinLineID": "BIGINT", "sinMachID": "BIGINT", "txtComments": "VARCHAR", "vchAddress": "VARCHAR",
            "vchAnalogName": "VARCHAR", "vchServer": "VARCHAR", "vchTopic": "VARCHAR", "vchUnits": "VARCHAR"
        }')) AS images,
        from_json(fitting[4], '{
            "change_lsn": "VARCHAR", "commit_lsn": "VARCHAR", "connector": "VARCHAR", "db": "VARCHAR",
            "event_serial_no": "BIGINT", "name": "VARCHAR", "schema": "VARCHAR", "snapshot": "VARCHAR",
            "table": "VARCHAR", "ts_ms": "BIGINT", "version": "VARCHAR"
        }') AS source
    FROM blocks
)
SELECT
    * EXCLUDE (images),
    images[1] AS after,
    images[2] AS before,
    images[CASE WHEN op = 'd' THEN 2 ELSE 1 END] AS affected,
    epoch_ms(ts_ms) AS updated_ts
FROM typed
