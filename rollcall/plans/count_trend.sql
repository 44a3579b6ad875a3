-- uses: minute_counts
WITH clock AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS minute
    FROM (SELECT DISTINCT minute::DATE::TIMESTAMP AS day FROM minute_counts)
), series AS (
    SELECT minute AS window_start, coalesce(male_count, 0) AS male_count,
           coalesce(female_count, 0) AS female_count, coalesce(total_count, 0) AS total_count
    FROM clock LEFT JOIN minute_counts USING (minute)
)
SELECT *, sum(total_count) OVER today::BIGINT AS day_running_total,
       sum(total_count) OVER last_hour::BIGINT AS hour_total,
       sum(female_count) OVER last_hour / nullif(hour_total, 0) AS hour_female_share
FROM series
WINDOW today AS (PARTITION BY window_start::DATE ORDER BY window_start),
       last_hour AS (ORDER BY window_start RANGE INTERVAL 59 MINUTE PRECEDING)
