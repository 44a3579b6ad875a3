-- uses: parsed_messages
WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY id) - 1 AS repeats
    FROM parsed_messages
    WHERE id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY arrived, msg_partition, msg_offset)
)
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count,
       count(*) AS total_count, sum(repeats)::BIGINT AS repeat_count
FROM firsts
GROUP BY minute
