-- uses: response_results
-- The events without their random ids.
SELECT first_name, last_name, gender, address, post_code, email, username, dob,
       registered_date, phone, picture, event_time
FROM response_results
WHERE published
