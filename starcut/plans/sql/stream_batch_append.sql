WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM member_messages),
p AS (SELECT string_split(msg_value, ',') AS p FROM d WHERE msg_value IS NOT NULL)
SELECT p[2] AS memberid, p[3] AS firstname, p[4] AS lastname, p[5] AS dob, p[6] AS gender, p[7] AS hicn,
       p[8] AS address1, p[9] AS address2, p[10] AS city, p[11] AS state, p[12] AS zip, p[13] AS phone
FROM p WHERE len(p) = 13
