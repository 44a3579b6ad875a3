-- Every message with its payload's fields. Times are plain UTC timestamps.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS payload_text FROM user_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(payload_text)) = 'OBJECT' THEN payload_text END AS payload
    FROM texts
), fields AS (
    SELECT *, payload ->> 'id' AS id, payload ->> 'first_name' AS first_name,
           payload ->> 'last_name' AS last_name, payload ->> 'gender' AS gender,
           payload ->> 'address' AS address, payload ->> 'post_code' AS post_code,
           payload ->> 'email' AS email, payload ->> 'username' AS username,
           payload ->> 'dob' AS dob, payload ->> 'registered_date' AS registered_date,
           payload ->> 'phone' AS phone, payload ->> 'picture' AS picture,
           payload ->> 'timestamp' AS timestamp_text
    FROM objects
)
SELECT *, make_timestamp(epoch_us(msg_timestamp)) AS arrived,
       regexp_matches(timestamp_text, '(Z|[+-]\d\d:\d\d)$') AS zoned,
       CASE WHEN regexp_full_match(
                timestamp_text,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN make_timestamp(epoch_us(
                try_cast(timestamp_text || if(zoned, '', 'Z') AS TIMESTAMPTZ)))
       END AS event_time,
       date_trunc('minute', event_time) AS minute,
       nullif(lower(trim(email, ' ')), '') AS account,
       CASE WHEN len(string_split(address, ', ')) >= 4
            THEN string_split(address, ', ')[-1] END AS country
FROM fields
