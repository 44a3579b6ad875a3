-- uses: parsed_messages, described_users
SELECT id, first_name, last_name, gender, address, post_code, email, username, dob,
       registered_date, phone, picture, event_time,
       CASE WHEN doc_id IS NOT NULL THEN 'kept'
            WHEN count(doc_id) OVER (PARTITION BY id) > 0 THEN 'updated'
            ELSE 'inserted' END AS action
FROM (FROM described_users UNION ALL BY NAME FROM parsed_messages)
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY event_time DESC NULLS LAST, doc_id DESC NULLS LAST, arrived DESC, msg_partition DESC,
             msg_offset DESC)
