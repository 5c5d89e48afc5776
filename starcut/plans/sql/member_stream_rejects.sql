SELECT topic, kafka_partition, kafka_offset, msg_ts, msg_value AS raw,
       CASE WHEN msg_value IS NULL THEN 'null_value' ELSE 'field_count' END AS error
FROM member_messages
WHERE msg_value IS NULL OR len(string_split(msg_value, ',')) <> 13
