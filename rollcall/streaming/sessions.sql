-- uses: parsed_messages
WITH steps AS (
    SELECT account, id, event_time,
           event_time > lag(event_time) OVER (PARTITION BY account ORDER BY event_time)
                        + INTERVAL 30 MINUTE AS opens
    FROM parsed_messages
    WHERE account IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account ORDER BY event_time) AS number
    FROM steps
)
SELECT account, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS message_count, count(DISTINCT id) AS id_count
FROM numbered
GROUP BY account, number
