-- uses: parsed_messages
SELECT msg_partition, msg_offset, arrived + INTERVAL 60 SECONDS AS deadline,
       if(count(doc_id) > 0, 'stored', 'overdue') AS status,
       min(epoch_us(stored_at)) - epoch_us(arrived) AS latency_micros
FROM parsed_messages m LEFT JOIN stored_users u
  ON m.email = u.email AND epoch_us(m.event_time) = epoch_us(u.event_time)
 AND epoch_us(stored_at) BETWEEN epoch_us(arrived) AND epoch_us(arrived) + 60000000
WHERE m.email IS NOT NULL AND m.event_time IS NOT NULL
  AND arrived + INTERVAL 60 SECONDS < (SELECT max(arrived) FROM parsed_messages)
GROUP BY msg_partition, msg_offset, arrived
