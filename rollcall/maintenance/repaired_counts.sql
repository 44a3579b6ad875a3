-- uses: parsed_messages
WITH both_sides AS (
    SELECT id, username, dob, first_name, last_name, gender, address, post_code, email,
           registered_date, phone, picture, epoch_us(event_time) AS micros, false AS added
    FROM stored_users
    UNION ALL
    SELECT id, username, dob, first_name, last_name, gender, address, post_code, email,
           registered_date, phone, picture, epoch_us(event_time), true
    FROM parsed_messages
), records AS (
    SELECT id, username, dob, gender, email, micros, bool_and(added) AS added,
           to_json([first_name, last_name, gender, address, post_code, email, registered_date,
                    phone, picture, micros::VARCHAR]) AS surviving
    FROM both_sides GROUP BY ALL
)
SELECT date_trunc('minute', make_timestamp(micros)) AS window_start,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender = 'female') AS female_count, count(*) AS total_count,
       count(*) FILTER (added) AS added_count, count(*) FILTER (id IS NULL) AS null_id_count
FROM records r
ANTI JOIN user_requests q
  ON q.request_kind = 'erase' AND nullif(lower(trim(q.email, ' ')), '') = lower(trim(r.email, ' '))
WHERE micros IS NOT NULL
  AND (id IS NOT NULL OR surviving NOT IN (SELECT surviving FROM records WHERE id IS NOT NULL))
GROUP BY 1
