-- uses: parsed_messages
SELECT msg_partition, msg_offset, octet_length(msg_value)::INT AS byte_count,
       CASE WHEN msg_value IS NOT NULL THEN payload_text IS NOT NULL END AS valid_utf8,
       payload_text, length(payload_text)::INT AS char_count
FROM parsed_messages
