-- uses: parsed_messages
WITH on_time AS (
    FROM parsed_messages WHERE abs(epoch_us(event_time) - epoch_us(arrived)) <= 60000000
)
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count,
       count(*) AS total_count
FROM on_time
WHERE minute + INTERVAL 1 MINUTE <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM on_time)
GROUP BY minute
