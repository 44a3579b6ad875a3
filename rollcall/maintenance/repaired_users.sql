-- uses: parsed_messages, described_users
SELECT doc_id, origin.id, coalesce(document.username, origin.username) AS username,
       coalesce(document.dob, origin.dob) AS dob, origin.id IS NOT NULL AS repaired
FROM described_users AS document
LEFT JOIN (FROM parsed_messages WHERE id IS NOT NULL) AS origin USING (email, event_time)
WHERE document.id IS NULL
QUALIFY 1 = row_number() OVER (PARTITION BY doc_id ORDER BY arrived, msg_partition, msg_offset)
