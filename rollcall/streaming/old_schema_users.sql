-- uses: parsed_messages
SELECT msg_partition, msg_offset, payload ->> '_id' AS _id, first_name, last_name, gender, address,
       post_code, email,
       CASE WHEN regexp_full_match(username, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z?')
            THEN try_cast(username AS TIMESTAMP) END AS username,
       registered_date, phone, picture, event_time AS "timestamp"
FROM parsed_messages
