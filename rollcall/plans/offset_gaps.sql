SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER log - 1 AS missing_count,
       make_timestamp(epoch_us(lag(msg_timestamp) OVER log)) AS time_before,
       make_timestamp(epoch_us(msg_timestamp)) AS time_after
FROM user_messages
WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
