-- uses: parsed_messages
WITH uses AS (
    SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits
    FROM parsed_messages
    WHERE account IS NOT NULL AND regexp_matches(phone, '[1-9]')
)
SELECT later.msg_partition, later.msg_offset, later.account, later.phone_digits,
       count(DISTINCT earlier.account) AS other_accounts
FROM uses AS later
JOIN uses AS earlier
  ON earlier.phone_digits = later.phone_digits AND earlier.account <> later.account
 AND earlier.arrived < later.arrived AND earlier.arrived >= later.arrived - INTERVAL 10 MINUTE
GROUP BY ALL
