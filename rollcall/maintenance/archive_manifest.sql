-- uses: described_users
SELECT coalesce(strftime(event_time, '%Y-%m-%d'), 'unknown') AS event_day, count(*) AS doc_count,
       count(DISTINCT id) AS id_count, count(*) FILTER (email IS NULL) AS null_emails,
       count(*) FILTER (email = '') AS empty_emails,
       coalesce(sum(length(address)), 0)::BIGINT AS address_chars,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM described_users
GROUP BY event_day
