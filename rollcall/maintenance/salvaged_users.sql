-- uses: parsed_messages
-- Spells out the three renamed keys that producers are known to send.
WITH respelled AS (
    SELECT msg_partition, msg_offset,
           concat_ws(',', if(id IS NULL, 'id', NULL), if(gender IS NULL, 'gender', NULL),
                     if(post_code IS NULL, 'post_code', NULL)) AS renamed_fields,
           coalesce(id, payload ->> '_id') AS id, first_name, last_name,
           coalesce(gender, payload ->> 'Gender') AS gender, address,
           coalesce(post_code, payload ->> 'postcode') AS post_code, email, username, dob,
           registered_date, phone, picture, event_time
    FROM parsed_messages
)
FROM respelled
WHERE renamed_fields <> '' AND COLUMNS(*) IS NOT NULL
