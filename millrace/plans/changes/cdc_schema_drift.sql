-- uses: changes
WITH blocks AS (
    SELECT
        landed_at,
        unnest(['payload', 'after', 'before', 'source']) AS block,
        unnest([payload, payload -> 'after', payload -> 'before', payload -> 'source']) AS content,
        unnest([
            ['after', 'before', 'op', 'source', 'ts_ms'],
            json_keys(to_json(after)),
            json_keys(to_json(before)),
            json_keys(to_json(source)) || ['connector', 'snapshot', 'version']
        ]) AS declared
    FROM changes
),
entries AS (
    SELECT landed_at, block, declared, unnest(map_entries(content::MAP(VARCHAR, JSON))) AS e
    FROM blocks
    WHERE json_type(content) = 'OBJECT'
),
judged AS (
    SELECT landed_at, block, e.key AS field, CASE
        WHEN NOT list_contains(declared, e.key) THEN 'unknown'
        WHEN coalesce(json_type(e.value), 'NULL') = 'NULL' THEN NULL
        WHEN e.key = 'reaLastWriteValue' AND json_type(e.value) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'misfit'
        WHEN regexp_matches(e.key, '^(bln|int|sin|reaOffset|reaSlope|reaValThresh|ts_ms|event_serial_no)')
            AND TRY_CAST(regexp_extract(e.value::VARCHAR, '^-?[0-9]+$') AS BIGINT) IS NULL THEN 'misfit'
    END AS problem
    FROM entries
)
SELECT
    block, field, problem, count(*) AS n_lines,
    make_timestamp(epoch_us(min(landed_at))) AS first_landed,
    make_timestamp(epoch_us(max(landed_at))) AS last_landed
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
