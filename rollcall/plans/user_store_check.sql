-- uses: parsed_messages
WITH sent AS (
    SELECT id, count(*) AS messages, min(msg_timestamp) AS first_sent
    FROM parsed_messages GROUP BY id
), stored AS (
    SELECT id, count(*) AS documents FROM stored_users GROUP BY id
)
SELECT id, coalesce(messages, 0) AS message_count, coalesce(documents, 0) AS doc_count,
       CASE WHEN messages IS NULL THEN 'store_only'
            WHEN documents IS NULL
             AND coalesce(first_sent > (SELECT max(stored_at) FROM stored_users), true)
            THEN 'pending'
            WHEN documents IS NULL THEN 'missing'
            WHEN documents > messages THEN 'doubled'
            ELSE 'stored' END AS status
FROM sent FULL JOIN stored USING (id)
WHERE id IS NOT NULL
