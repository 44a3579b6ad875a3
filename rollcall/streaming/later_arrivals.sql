-- uses: parsed_messages
WITH ends AS (
    SELECT msg_partition, max(msg_offset) AS last_offset
    FROM parsed_messages
    WHERE arrived < (SELECT min(arrived) + INTERVAL 24 HOUR FROM parsed_messages)
    GROUP BY msg_partition
)
SELECT msg_partition, msg_offset, arrived AS msg_timestamp, id, gender, event_time
FROM parsed_messages LEFT JOIN ends USING (msg_partition)
WHERE last_offset IS NULL OR msg_offset > last_offset
