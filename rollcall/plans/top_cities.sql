-- uses: described_users
SELECT country,
       row_number() OVER (
           PARTITION BY country ORDER BY count(DISTINCT account) DESC, city, state
       )::INT AS city_rank,
       state, city, count(DISTINCT account) AS account_count
FROM described_users
WHERE account IS NOT NULL AND city <> ''
GROUP BY country, state, city
QUALIFY city_rank <= 5
