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
member_checked AS (
    SELECT file_name, line_no, value, p,
           len(p) = 13 AS count_ok,
           NOT coalesce(regexp_full_match(p[1], '\d+'), false) AS f_record_id,
           NOT coalesce(regexp_full_match(p[2], '^\w+$'), false) AS f_memberid,
           NOT coalesce(regexp_full_match(p[3], '[A-Za-z0-9_'']+\s?'), false) AS f_firstname,
           NOT coalesce(regexp_full_match(p[4], '[A-Za-z0-9_'']+\s?'), false) AS f_lastname,
           NOT coalesce(regexp_full_match(p[5], '^\d{4}\-(0?[1-9]|1[012])\-(0?[1-9]|[12][0-9]|3[01])$'), false) AS f_dob,
           NOT coalesce(regexp_full_match(p[6], '^(?:m|M|male|Male|f|F|female|Female)$'), false) AS f_gender
    FROM member_split
),
member_flagged AS (
    SELECT *,
           CASE WHEN NOT count_ok THEN ['field_count']
                ELSE list_filter([CASE WHEN f_record_id THEN 'record_id' END, CASE WHEN f_memberid THEN 'memberid' END,
                                  CASE WHEN f_firstname THEN 'firstname' END, CASE WHEN f_lastname THEN 'lastname' END,
                                  CASE WHEN f_dob THEN 'dob' END, CASE WHEN f_gender THEN 'gender' END],
                                 lambda x: x IS NOT NULL) END AS reasons
    FROM member_checked
),
member_valid AS (
    SELECT file_name, line_no,
           nullif(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS record_id,
           nullif(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS memberid,
           nullif(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS firstname,
           nullif(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS lastname,
           nullif(regexp_replace(p[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS dob,
           nullif(regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS gender,
           nullif(regexp_replace(p[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS hicn,
           nullif(regexp_replace(p[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS address1,
           nullif(regexp_replace(p[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS address2,
           nullif(regexp_replace(p[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS city,
           nullif(regexp_replace(p[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS state,
           nullif(regexp_replace(p[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS zip,
           nullif(regexp_replace(p[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS phone
    FROM member_flagged WHERE len(reasons) = 0
)
SELECT file_name, line_no,
       year(d)::INTEGER AS year, month(d)::INTEGER AS month
FROM (SELECT file_name, line_no,
             CASE WHEN regexp_full_match(dob, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})')
                  THEN TRY_CAST(regexp_extract(dob, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' ||
                                lpad(regexp_extract(dob, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' ||
                                lpad(regexp_extract(dob, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) END AS d
      FROM member_valid)
