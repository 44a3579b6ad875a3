-- uses: parsed_messages
WITH objects AS (
    SELECT payload, arrived::DATE AS arrival_date,
           count(*) OVER (PARTITION BY arrived::DATE) AS day_objects
    FROM parsed_messages
    WHERE payload IS NOT NULL
), fields AS (
    SELECT *, json_type(payload, '/' || field_name) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(payload))) AS field_name FROM objects)
)
SELECT arrival_date, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS message_count, count(*) / any_value(day_objects) AS share,
       field_name IN ('id', 'first_name', 'last_name', 'gender', 'address', 'post_code', 'email',
                      'username', 'dob', 'registered_date', 'phone', 'picture', 'timestamp')
           AS declared
FROM fields
GROUP BY 1, 2, 3
