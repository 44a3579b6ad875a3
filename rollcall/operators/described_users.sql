-- Every stored document with the values derived from it. Times are plain UTC timestamps.
WITH documents AS (
    SELECT * REPLACE (make_timestamp(epoch_us(stored_at)) AS stored_at,
                      make_timestamp(epoch_us(event_time)) AS event_time),
           string_split(address, ', ') AS pieces,
           nullif(lower(trim(email, ' ')), '') AS account
    FROM stored_users
)
SELECT *, date_trunc('minute', event_time) AS minute,
       CASE WHEN len(pieces) >= 4 THEN pieces[-3] END AS city,
       CASE WHEN len(pieces) >= 4 THEN pieces[-2] END AS state,
       CASE WHEN len(pieces) >= 4 THEN pieces[-1] END AS country,
       CASE WHEN regexp_matches(dob, '^\d{4}-\d\d-\d\d')
            THEN try_cast(dob[:10] AS DATE) END AS birth_date,
       CASE WHEN regexp_matches(registered_date, '^\d{4}-\d\d-\d\d')
            THEN try_cast(registered_date[:10] AS DATE) END AS registered_on,
       CASE WHEN regexp_matches(phone, '[1-9]')
            THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone_digits,
       account IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY account ORDER BY event_time DESC NULLS LAST, doc_id DESC) AS is_current
FROM documents
