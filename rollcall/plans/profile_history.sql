-- uses: described_users
WITH steps AS (
    SELECT *, [last_name, address, post_code, phone] IS DISTINCT FROM
              lag([last_name, address, post_code, phone])
                  OVER (PARTITION BY account ORDER BY event_time, doc_id) AS opens
    FROM described_users
    WHERE account IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account ORDER BY event_time, doc_id)::INT
                  AS version_no
    FROM steps
)
SELECT account, version_no, last_name, address, post_code, phone, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY account ORDER BY version_no) AS valid_to,
       count(*) AS doc_count
FROM numbered
GROUP BY account, version_no, last_name, address, post_code, phone
