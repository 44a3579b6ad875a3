-- uses: parsed_messages
SELECT trigger_time, minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count,
       count(*) AS total_count,
       sum(count(*)) OVER (PARTITION BY minute ORDER BY trigger_time)::BIGINT AS total_so_far
FROM (SELECT *, date_trunc('minute', arrived) + INTERVAL 1 MINUTE AS trigger_time
      FROM parsed_messages)
WHERE minute IS NOT NULL
GROUP BY trigger_time, minute
