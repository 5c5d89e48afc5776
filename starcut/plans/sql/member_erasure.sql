WITH messages AS (
    SELECT *, CASE WHEN len(string_split(msg_value, ',')) = 13 THEN string_split(msg_value, ',')[2] END AS sent FROM member_messages
),
named AS (
    SELECT coalesce(nullif(regexp_replace(msg_key, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''),
                    nullif(regexp_replace(sent, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS k, *
    FROM messages
),
last AS (
    SELECT translate(k, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS memberid, msg_ts, msg_value,
           row_number() OVER (PARTITION BY translate(k, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                              ORDER BY msg_ts DESC, kafka_partition DESC, kafka_offset DESC, topic DESC) AS r
    FROM named WHERE k IS NOT NULL
),
erased AS (SELECT memberid, msg_ts AS requested_at FROM last WHERE r = 1 AND msg_value IS NULL),
uses AS (
    SELECT 'file' AS t, string_split_regex(value, '[,\t]')[2] AS k FROM member_lines
    UNION ALL SELECT 'store', memberid FROM member_store
    UNION ALL SELECT 'claim', memberid FROM claim_records
    UNION ALL SELECT 'claim', memberid FROM skewed_claim_records
),
counts AS (
    SELECT translate(regexp_replace(k, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS memberid,
           count(*) FILTER (t = 'file') AS file_lines, count(*) FILTER (t = 'store') AS stored_rows, count(*) FILTER (t = 'claim') AS claims
    FROM uses GROUP BY 1
)
SELECT e.memberid, e.requested_at, coalesce(file_lines, 0) AS file_lines, coalesce(stored_rows, 0) AS stored_rows, coalesce(claims, 0) AS claims
FROM erased e LEFT JOIN counts c ON c.memberid = e.memberid
