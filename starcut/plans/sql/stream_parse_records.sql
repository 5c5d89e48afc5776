WITH m AS (SELECT *, string_split(msg_value, ',') AS p FROM member_messages),
o AS (SELECT *, msg_value IS NOT NULL AND len(p) = 13 AS ok FROM m)
SELECT kafka_partition, kafka_offset,
       CASE WHEN ok THEN p[1] END AS record_id, CASE WHEN ok THEN p[2] END AS memberid,
       CASE WHEN ok THEN p[3] END AS firstname, CASE WHEN ok THEN p[4] END AS lastname,
       CASE WHEN ok THEN p[5] END AS dob, CASE WHEN ok THEN p[6] END AS gender,
       CASE WHEN ok THEN p[7] END AS hicn, CASE WHEN ok THEN p[8] END AS address1,
       CASE WHEN ok THEN p[9] END AS address2, CASE WHEN ok THEN p[10] END AS city,
       CASE WHEN ok THEN p[11] END AS state, CASE WHEN ok THEN p[12] END AS zip,
       CASE WHEN ok THEN p[13] END AS phone,
       msg_value AS raw,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN len(p) <> 13 THEN 'field_count' END AS error
FROM o
