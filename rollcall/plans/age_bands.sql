-- uses: described_users
WITH ages AS (
    SELECT gender,
           CASE WHEN birth_date <= event_time::DATE
                THEN year(event_time) - year(birth_date)
                     - (strftime(event_time, '%m%d') < strftime(birth_date, '%m%d'))::INT END AS age
    FROM described_users
    WHERE is_current
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 90 THEN '90+'
            ELSE format('{}-{}', age // 10 * 10, age // 10 * 10 + 9) END AS age_band,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count,
       count(*) AS total_count, avg(age) AS mean_age
FROM ages
GROUP BY age_band
