-- uses: described_users
WITH asked AS (
    SELECT DISTINCT request_id, nullif(lower(trim(email, ' ')), '') AS account
    FROM user_requests
    WHERE request_kind = 'access'
), holdings AS (
    SELECT *, count(*) OVER own AS documents, min(stored_at) OVER own AS first_stored_at
    FROM described_users
    WINDOW own AS (PARTITION BY account)
    QUALIFY is_current
)
SELECT request_id, account, coalesce(documents, 0) AS doc_count, first_stored_at, doc_id,
       first_name, last_name, address, phone
FROM asked LEFT JOIN holdings USING (account)
