-- uses: parsed_messages, minute_counts
WITH positions AS (
    FROM offset_commits
    WHERE consumer_group = 'gender_counts'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY msg_partition ORDER BY committed_at DESC, commit_id DESC)
), parts AS (
    SELECT minute, (gender = 'male')::INT AS male, (gender = 'female')::INT AS female, 1 AS total,
           false AS stored
    FROM parsed_messages LEFT JOIN positions USING (msg_partition)
    WHERE minute IS NOT NULL AND (next_offset IS NULL OR msg_offset >= next_offset)
    UNION ALL
    SELECT minute, male_count, female_count, total_count, true FROM minute_counts
)
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
       coalesce(sum(male), 0)::BIGINT AS male_count,
       coalesce(sum(female), 0)::BIGINT AS female_count, sum(total)::BIGINT AS total_count,
       CASE WHEN bool_and(stored) THEN 'kept' WHEN bool_or(stored) THEN 'updated'
            ELSE 'inserted' END AS action
FROM parts
GROUP BY minute
