-- uses: described_users
SELECT country, state,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count,
       count(*) AS total_count,
       sum(count(*)) OVER (PARTITION BY country)::BIGINT AS country_total,
       total_count / country_total AS country_share
FROM (SELECT gender, coalesce(country, 'unknown') AS country, coalesce(state, 'unknown') AS state
      FROM described_users WHERE is_current)
GROUP BY country, state
