-- uses: parsed_messages
WITH gaps AS (
    SELECT *, array_to_string([
        name FOR name IN ['id', 'first_name', 'last_name', 'gender', 'address', 'post_code',
                          'email', 'username', 'dob', 'registered_date', 'phone', 'picture',
                          'timestamp']
        IF (payload ->> name) IS NULL], ',') AS missing
    FROM parsed_messages
)
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN payload_text IS NULL THEN 'not_utf8'
            WHEN payload IS NULL THEN 'not_object'
            WHEN missing <> '' THEN 'missing_field'
            WHEN gaps.event_time IS NULL THEN 'bad_time'
            ELSE 'accepted' END AS status,
       CASE WHEN status = 'missing_field' THEN missing END AS missing_fields,
       CASE WHEN status = 'accepted' THEN id END AS id,
       CASE WHEN status = 'accepted' THEN event_time END AS event_time
FROM gaps
