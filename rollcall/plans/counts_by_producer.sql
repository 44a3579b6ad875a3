-- uses: parsed_messages
SELECT producer_id,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count,
       count(*) AS total_count
FROM parsed_messages
GROUP BY producer_id
