-- uses: response_results
SELECT response_id, place::INT AS result_index,
       first_name, last_name, gender, address, post_code, email, username, dob,
       registered_date, phone, picture
FROM response_results
WHERE reason IS NULL
