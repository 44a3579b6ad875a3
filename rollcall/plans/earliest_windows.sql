-- uses: parsed_messages
SELECT row_number() OVER (ORDER BY minute)::INT AS window_rank,
       minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count,
       count(*) AS total_count
FROM parsed_messages
WHERE minute IS NOT NULL
GROUP BY minute
QUALIFY window_rank <= 20
