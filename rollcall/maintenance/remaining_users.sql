-- uses: described_users
SELECT doc_id, id, email, event_time
FROM described_users
WHERE NOT EXISTS (
    FROM user_requests AS request
    WHERE request_kind = 'erase' AND lower(trim(request.email, ' ')) = account)
