SELECT topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
       md5(msg_value) AS payload_md5
FROM user_messages
