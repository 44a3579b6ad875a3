-- uses: parsed_messages
WITH positions AS (
    FROM offset_commits
    WHERE consumer_group = 'user_ingest'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY msg_partition ORDER BY committed_at DESC, commit_id DESC)
)
SELECT msg_partition, msg_offset,
       id, first_name, last_name, gender, address, post_code, email, username, dob,
       registered_date, phone, picture, event_time
FROM parsed_messages LEFT JOIN positions USING (msg_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset
