WITH frequencies AS (
    SELECT field_name, value, count(*) AS times
    FROM stored_users UNPIVOT INCLUDE NULLS (value FOR field_name IN (
        id, first_name, last_name, gender, address, post_code, email, username, dob,
        registered_date, phone, picture))
    GROUP BY ALL
)
SELECT field_name, sum(times)::BIGINT AS doc_count,
       sum(if(value IS NULL, times, 0))::BIGINT AS null_count,
       sum(if(trim(value, ' ') = '', times, 0))::BIGINT AS blank_count,
       count(value) AS distinct_count, max(length(value))::INT AS max_length,
       first(value ORDER BY times DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(if(value IS NULL, 0, times)) AS top_count
FROM frequencies
GROUP BY field_name
