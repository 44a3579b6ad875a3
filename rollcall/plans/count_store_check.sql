-- uses: minute_counts, described_users
WITH recount AS (
    SELECT minute, count(*) FILTER (gender = 'male') AS males,
           count(*) FILTER (gender = 'female') AS females, count(*) AS users
    FROM described_users
    WHERE minute IS NOT NULL
    GROUP BY minute
)
SELECT minute AS window_start, coalesce(total_count, 0) AS counted_total,
       coalesce(users, 0) AS user_total, coalesce(male_count, 0) - coalesce(males, 0) AS male_diff,
       coalesce(female_count, 0) - coalesce(females, 0) AS female_diff,
       counted_total - user_total AS total_diff,
       CASE WHEN total_count IS NULL THEN 'no_counts'
            WHEN users IS NULL THEN 'no_users'
            WHEN male_diff = 0 AND female_diff = 0 AND total_diff = 0 THEN 'equal'
            ELSE 'different' END AS status
FROM minute_counts FULL JOIN recount USING (minute)
