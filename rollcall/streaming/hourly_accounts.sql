-- uses: parsed_messages, described_users
WITH known AS (
    SELECT account, min(arrived) AS since
    FROM (SELECT account, arrived FROM parsed_messages
          UNION ALL SELECT account, stored_at FROM described_users)
    GROUP BY account
)
SELECT hour_start, count(*) AS message_count,
       count(*) FILTER (account IS NULL) AS anonymous_count,
       count(DISTINCT account) FILTER (since >= hour_start) AS new_accounts,
       count(DISTINCT account) FILTER (since < hour_start) AS returning_accounts
FROM (SELECT account, date_trunc('hour', arrived) AS hour_start FROM parsed_messages)
LEFT JOIN known USING (account)
GROUP BY hour_start
