-- uses: minute_counts
SELECT grain, period, sum(male_count)::BIGINT AS male_count,
       sum(female_count)::BIGINT AS female_count, sum(total_count)::BIGINT AS total_count,
       sum(total_count - male_count - female_count)::BIGINT AS other_count,
       sum(female_count) / nullif(sum(total_count), 0) AS female_share
FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
             unnest([strftime(minute, '%Y-%m-%d %H'), strftime(minute, '%Y-%m-%d'), 'all'])
                 AS period
      FROM minute_counts)
GROUP BY grain, period
