-- uses: parsed_messages
WITH windows AS (
    SELECT delay_seconds, count(*) AS messages,
           count(*) FILTER (arrived >= minute + to_seconds(60 + delay_seconds)) AS lost
    FROM (SELECT minute, arrived, unnest([0, 30, 60, 120, 300, 900, 3600, 86400]) AS delay_seconds
          FROM parsed_messages)
    WHERE minute IS NOT NULL
    GROUP BY delay_seconds, minute
)
SELECT delay_seconds, sum(lost)::BIGINT AS lost_messages, sum(lost) / sum(messages) AS lost_share,
       count(*) FILTER (lost > 0) AS damaged_windows,
       count(*) FILTER (lost = messages) AS vanished_windows
FROM windows
GROUP BY delay_seconds
