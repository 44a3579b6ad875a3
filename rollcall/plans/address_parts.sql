-- uses: response_results
SELECT response_id, street_number, street_name, city, state, country, address
FROM response_results
WHERE published
