-- uses: parsed_messages
SELECT msg_partition, msg_offset, gender, CASE gender WHEN 'male' THEN 1 END AS male_flag,
       CASE gender WHEN 'female' THEN 1 END AS female_flag
FROM parsed_messages
