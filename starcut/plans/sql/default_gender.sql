WITH
member_data AS (
    SELECT m.file_name, m.line_no, m.value
    FROM (SELECT DISTINCT file_name, line_no, value FROM member_lines) m
    WHERE NOT EXISTS (SELECT 1 FROM member_lines h
                      WHERE h.line_no = 1 AND h.file_name = m.file_name AND h.value = m.value)
),
member_split AS (
    SELECT file_name, line_no, value, string_split(value, ',') AS p FROM member_data
),
member_typed AS (
    SELECT file_name, line_no, p, len(p) = 13 AS count_ok,
           nullif(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS t_record_id,
           nullif(regexp_replace(p[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS t_dob
    FROM member_split
),
member_conv AS (
    SELECT *,
           CASE WHEN regexp_full_match(t_record_id, '[+-]?[0-9]+') THEN TRY_CAST(t_record_id AS INTEGER) END AS v_record_id,
           CASE WHEN regexp_full_match(t_dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_dob AS DATE) END AS v_dob
    FROM member_typed
)
, scanned AS (
SELECT file_name, line_no, v_record_id AS record_id,
       nullif(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS memberid,
       nullif(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS firstname,
       nullif(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS lastname,
       v_dob AS dob,
       nullif(regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS gender,
       nullif(regexp_replace(p[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS hicn,
       nullif(regexp_replace(p[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS address1,
       nullif(regexp_replace(p[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS address2,
       nullif(regexp_replace(p[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS city,
       nullif(regexp_replace(p[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS state,
       nullif(regexp_replace(p[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS zip,
       nullif(regexp_replace(p[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS phone,
       CASE WHEN NOT count_ok
              OR NOT coalesce(regexp_full_match(p[1], '\d+'), false)
              OR NOT coalesce(regexp_full_match(p[2], '^\w+$'), false)
              OR NOT coalesce(regexp_full_match(p[3], '[A-Za-z0-9_'']+\s?'), false)
              OR NOT coalesce(regexp_full_match(p[4], '[A-Za-z0-9_'']+\s?'), false)
              OR NOT coalesce(regexp_full_match(p[6], '^(?:m|M|male|Male|f|F|female|Female)$'), false)
              OR (t_record_id IS NOT NULL AND v_record_id IS NULL)
              OR (t_dob IS NOT NULL AND v_dob IS NULL) THEN '1' END AS "invalidData"
FROM member_conv
)
SELECT file_name, line_no, coalesce(gender, 'U') AS gender FROM scanned
