-- uses: parsed_messages
SELECT country,
       regexp_replace(regexp_replace(post_code, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
       count(*) AS message_count,
       count(*) FILTER (json_type(payload, '$.post_code') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
           AS numeric_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM parsed_messages
WHERE post_code IS NOT NULL AND country IS NOT NULL
GROUP BY country, shape
