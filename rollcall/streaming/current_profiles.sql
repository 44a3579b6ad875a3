-- uses: parsed_messages
-- arg_max passes over null values.
SELECT account, arg_max(first_name, turn) AS first_name, arg_max(last_name, turn) AS last_name,
       arg_max(gender, turn) AS gender, arg_max(address, turn) AS address,
       arg_max(phone, turn) AS phone, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(*) AS message_count
FROM (SELECT *, row_number() OVER (ORDER BY event_time, msg_partition, msg_offset) AS turn
      FROM parsed_messages)
WHERE account IS NOT NULL AND event_time IS NOT NULL
GROUP BY account
