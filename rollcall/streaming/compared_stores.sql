-- uses: response_results
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count,
       count(*) AS total_count, count(*) AS user_count, count(*) AS id_count
FROM (SELECT gender, date_trunc('minute', event_time) AS minute
      FROM response_results WHERE published)
GROUP BY minute
