WITH active AS (
    SELECT DISTINCT producer_id,
           date_trunc('minute', make_timestamp(epoch_us(msg_timestamp))) AS minute
    FROM user_messages
    WHERE producer_id IS NOT NULL
), stretches AS (
    SELECT producer_id, minute AS silent_until,
           lag(minute) OVER (PARTITION BY producer_id ORDER BY minute) + INTERVAL 1 MINUTE
               AS silent_from
    FROM active
)
SELECT producer_id, host_name, silent_from, silent_until,
       date_diff('minute', silent_from, silent_until) AS silent_minutes
FROM stretches LEFT JOIN producers USING (producer_id)
WHERE silent_minutes >= 5
