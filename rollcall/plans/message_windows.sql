-- uses: parsed_messages
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
       msg_partition, msg_offset, event_time
FROM parsed_messages
WHERE minute IS NOT NULL
