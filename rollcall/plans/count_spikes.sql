-- uses: minute_counts
WITH moments AS (
    SELECT minute, total_count, coalesce(sum(total_count) OVER baseline, 0) AS total,
           60 * coalesce(sum(total_count::HUGEINT * total_count) OVER baseline, 0) - total * total
               AS spread
    FROM minute_counts
    WINDOW baseline AS (
        ORDER BY minute RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
)
SELECT minute AS window_start, total_count, total / 60 AS baseline_mean,
       sqrt(spread) / 60 AS baseline_stddev
FROM moments
WHERE total_count >= 5 AND 60 * total_count > total + 4 * sqrt(spread)
