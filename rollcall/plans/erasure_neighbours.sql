-- uses: described_users
WITH RECURSIVE uses AS (
    SELECT DISTINCT account, phone_digits FROM described_users WHERE account IS NOT NULL
), links AS (
    SELECT DISTINCT a.account, b.account AS neighbour
    FROM uses AS a JOIN uses AS b USING (phone_digits)
    WHERE a.account <> b.account
), reach (account, hops, nearest_requester) USING KEY (account) AS (
    SELECT DISTINCT account, 0, account
    FROM uses JOIN user_requests ON account = lower(trim(email, ' ')) AND request_kind = 'erase'
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_requester)
    FROM reach JOIN links USING (account)
    WHERE neighbour NOT IN (SELECT account FROM recurring.reach)
    GROUP BY neighbour
)
FROM reach
