-- uses: described_users
-- The fields read back from the payloads; how a payload is spelled is left open.
SELECT doc_id, id, last_name, address,
       replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp_text
FROM described_users
