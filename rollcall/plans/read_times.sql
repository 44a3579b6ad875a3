-- uses: parsed_messages
SELECT msg_partition, msg_offset, timestamp_text, event_time FROM parsed_messages
