-- uses: described_users
WITH claims AS (
    SELECT lower(trim(username, ' ')) AS username, account, min(event_time) AS first_seen
    FROM described_users
    WHERE account IS NOT NULL AND trim(username, ' ') <> ''
    GROUP BY 1, 2
)
SELECT *, count(*) OVER (PARTITION BY username) AS account_count,
       row_number() OVER (PARTITION BY username ORDER BY first_seen NULLS LAST, account)::INT
           AS claim_rank
FROM claims
QUALIFY account_count > 1
