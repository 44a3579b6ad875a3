-- uses: parsed_messages
WITH corrected AS (
    SELECT gender, if(zoned, 0, coalesce(clock_offset_minutes, 0)) AS shift,
           date_trunc('minute', event_time - to_minutes(shift)) AS minute
    FROM parsed_messages LEFT JOIN producers USING (producer_id)
    WHERE event_time IS NOT NULL
)
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count,
       count(*) AS total_count, count(*) FILTER (shift <> 0) AS shifted_count
FROM corrected
GROUP BY minute
