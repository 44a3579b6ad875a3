-- uses: parsed_messages
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count,
       count(*) AS total_count,
       female_count / total_count AS female_share
FROM (SELECT gender, minute - to_minutes(unnest(range(5))) AS window_start FROM parsed_messages)
WHERE window_start IS NOT NULL
GROUP BY window_start
