SELECT
    topic,
    partition_no,
    lag(msg_offset) OVER log + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER log - 1 AS n_missing,
    make_timestamp(epoch_us(lag(appended_at) OVER log)) AS before_at,
    make_timestamp(epoch_us(appended_at)) AS after_at
FROM broker_records
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY n_missing > 0
