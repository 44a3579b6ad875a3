-- uses: parsed_messages
SELECT msg_partition, msg_offset,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS sent_as,
       post_code
FROM (SELECT *, json_type(payload, '$.post_code') AS kind FROM parsed_messages)
WHERE payload IS NOT NULL
