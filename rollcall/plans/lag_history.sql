WITH ends AS (
    SELECT *, (SELECT max(msg_offset) + 1 FROM user_messages AS message
               WHERE message.msg_partition = saved.msg_partition
                 AND msg_timestamp <= committed_at) AS end_offset
    FROM offset_commits AS saved
)
SELECT commit_id, consumer_group, msg_partition, end_offset,
       CASE WHEN end_offset < next_offset THEN 0 ELSE end_offset - next_offset END AS offset_lag,
       coalesce(next_offset < lag(next_offset) OVER (
           PARTITION BY consumer_group, msg_partition ORDER BY committed_at, commit_id), false)
           AS rewound
FROM ends
