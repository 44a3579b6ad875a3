-- uses: described_users
WITH RECURSIVE uses AS (
    SELECT DISTINCT account, phone_digits FROM described_users WHERE account IS NOT NULL
), links AS (
    SELECT DISTINCT a.account, b.account AS neighbour
    FROM uses AS a JOIN uses AS b USING (phone_digits)
    WHERE a.account <> b.account
), reach AS (
    SELECT account AS origin, account FROM uses
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (account)
), members AS (
    SELECT account, min(origin) AS identity_id FROM reach GROUP BY account
)
SELECT account, identity_id, count(*) OVER (PARTITION BY identity_id) AS account_count,
       sum(count(*)) OVER (PARTITION BY identity_id)::BIGINT AS doc_count
FROM members JOIN described_users USING (account)
GROUP BY account, identity_id
