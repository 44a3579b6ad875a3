-- uses: described_users
WITH contents AS (
    SELECT *, [id, first_name, last_name, gender, address, post_code, email, username, dob,
               registered_date, phone, picture, event_time::VARCHAR] AS content
    FROM described_users
)
SELECT doc_id, stored_at, id, email, event_time, count(*) OVER (PARTITION BY content) AS copies
FROM contents
WHERE list_count(content) > 0
QUALIFY 1 = row_number() OVER (PARTITION BY content ORDER BY stored_at, doc_id)
