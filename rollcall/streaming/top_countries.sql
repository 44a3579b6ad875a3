-- uses: parsed_messages
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, country)::INT
           AS country_rank,
       country,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count,
       count(*) AS total_count
FROM (SELECT *, date_trunc('hour', event_time) AS hour_start FROM parsed_messages)
WHERE hour_start IS NOT NULL AND country IS NOT NULL
GROUP BY hour_start, country
QUALIFY country_rank <= 3
