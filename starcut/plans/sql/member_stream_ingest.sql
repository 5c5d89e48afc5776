WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value, msg_ts FROM member_messages),
p AS (SELECT string_split(msg_value, ',') AS p, msg_ts, kafka_partition, kafka_offset
      FROM d WHERE msg_value IS NOT NULL AND len(string_split(msg_value, ',')) = 13),
latest AS (
    SELECT p[2] AS memberid,
           arg_max(struct_pack(firstname := p[3], lastname := p[4], dob := p[5], gender := p[6], hicn := p[7],
                               address1 := p[8], address2 := p[9], city := p[10], state := p[11], zip := p[12],
                               phone := p[13], written_at := msg_ts),
                   struct_pack(msg_ts, kafka_partition, kafka_offset)) AS r
    FROM p GROUP BY p[2]
)
SELECT memberid, r.firstname, r.lastname, r.dob, r.gender, r.hicn, r.address1, r.address2, r.city, r.state, r.zip,
       r.phone, r.written_at
FROM latest
UNION ALL
SELECT s.memberid, s.firstname, s.lastname, s.dob, s.gender, s.hicn, s.address1, s.address2, s.city, s.state, s.zip,
       s.phone, s.written_at
FROM member_store s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.memberid = s.memberid)
