-- uses: machine_changes
-- The true counts that the job estimates.
WITH dated AS (
    SELECT updated_ts::DATE AS event_date, after.sinMachID AS machine, [after.sinMachID, after.sinAnalogID] AS tag
    FROM machine_changes
    WHERE after.sinAnalogID IS NOT NULL
)
SELECT
    event_date,
    count(*) AS n_lines,
    count(DISTINCT machine) AS n_machines,
    count(DISTINCT tag) AS n_tags,
    (SELECT count(DISTINCT tag) FROM dated earlier WHERE earlier.event_date <= today.event_date) AS n_tags_so_far
FROM dated today
GROUP BY event_date
