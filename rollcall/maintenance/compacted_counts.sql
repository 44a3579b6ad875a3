-- uses: minute_counts
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, * EXCLUDE (minute)
FROM minute_counts
