-- Every result of every distinct response; a response without results has one row with none.
WITH objects AS (
    SELECT DISTINCT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS document
    FROM profile_responses
), places AS (
    SELECT *, unnest(range(greatest(json_array_length(document, '$.results')::INT, 1))) AS place,
           ['name.first', 'name.last', 'gender', 'location.street.number', 'location.street.name',
            'location.city', 'location.state', 'location.country', 'location.postcode', 'email',
            'login.username', 'dob.date', 'registered.date', 'phone', 'picture.medium'] AS leaves
    FROM objects
), profiles AS (
    SELECT *, json_extract(document, '$.results[' || place || ']') AS profile FROM places
)
SELECT *, make_timestamp(epoch_us(fetched_at)) AS event_time,
       [leaf FOR leaf IN leaves IF NOT json_exists(profile, '$.' || leaf)][1] AS first_absent,
       [leaf FOR leaf IN leaves IF json_type(profile, '$.' || leaf) = 'NULL'][1] AS first_null,
       CASE WHEN document IS NULL THEN 'unparseable'
            WHEN coalesce(json_type(profile), 'NULL') = 'NULL' THEN 'no_result'
            WHEN first_absent IS NOT NULL THEN 'missing_field'
            WHEN first_null IS NOT NULL THEN 'null_field' END AS reason,
       place = 0 AND coalesce(reason, 'null_field') = 'null_field' AS published,
       profile ->> '$.name.first' AS first_name, profile ->> '$.name.last' AS last_name,
       profile ->> '$.gender' AS gender, profile ->> '$.location.street.number' AS street_number,
       profile ->> '$.location.street.name' AS street_name, profile ->> '$.location.city' AS city,
       profile ->> '$.location.state' AS state, profile ->> '$.location.country' AS country,
       format('{} {}, {}, {}, {}', coalesce(street_number, 'None'), coalesce(street_name, 'None'),
              coalesce(city, 'None'), coalesce(state, 'None'), coalesce(country, 'None'))
           AS address,
       profile ->> '$.location.postcode' AS post_code, profile ->> '$.email' AS email,
       profile ->> '$.login.username' AS username, profile ->> '$.dob.date' AS dob,
       profile ->> '$.registered.date' AS registered_date, profile ->> '$.phone' AS phone,
       profile ->> '$.picture.medium' AS picture
FROM profiles
