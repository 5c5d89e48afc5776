SELECT kafka_partition, kafka_offset, coalesce(msg_key, 'null') || '----' || coalesce(msg_value, 'null') AS line
FROM member_messages
