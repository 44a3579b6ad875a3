-- uses: described_users
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count,
       count(*) AS total_count
FROM described_users
WHERE minute IS NOT NULL
GROUP BY minute
