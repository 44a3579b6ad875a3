-- uses: parsed_messages
WITH stored_without_id AS (
    SELECT m.id FROM parsed_messages m JOIN stored_users u
      ON u.id IS NULL AND epoch_us(m.event_time) IS NOT DISTINCT FROM epoch_us(u.event_time)
     AND [m.first_name, m.last_name, m.gender, m.address, m.post_code, m.email,
          m.registered_date, m.phone, m.picture] IS NOT DISTINCT FROM
         [u.first_name, u.last_name, u.gender, u.address, u.post_code, u.email,
          u.registered_date, u.phone, u.picture]
)
SELECT msg_partition, msg_offset,
       id, first_name, last_name, gender, address, post_code, email, username, dob,
       registered_date, phone, picture, event_time
FROM parsed_messages ANTI JOIN stored_users USING (id) ANTI JOIN stored_without_id USING (id)
WHERE id IS NOT NULL AND msg_timestamp <= (SELECT max(stored_at) FROM stored_users)
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY arrived, msg_partition, msg_offset)
