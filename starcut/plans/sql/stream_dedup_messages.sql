SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value, msg_ts FROM member_messages
