-- uses: parsed_messages
SELECT msg_partition, msg_offset,
       id, first_name, last_name, gender, address, post_code, email, username, dob,
       registered_date, phone, picture, event_time AS "timestamp"
FROM parsed_messages
