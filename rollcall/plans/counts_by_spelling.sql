-- uses: parsed_messages
SELECT gender, count(*) AS total_count FROM parsed_messages GROUP BY gender
