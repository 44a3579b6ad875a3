-- uses: response_results
SELECT response_id, first_name, last_name, gender, address, post_code, email, username, dob,
       registered_date, phone, picture
FROM response_results
WHERE published
