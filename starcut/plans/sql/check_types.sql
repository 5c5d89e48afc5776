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
SELECT file_name, line_no, "column", data_type, value FROM (
    SELECT file_name, line_no, 'record_id' AS "column", 'int' AS data_type, t_record_id AS value
    FROM member_conv WHERE count_ok AND t_record_id IS NOT NULL AND v_record_id IS NULL
    UNION ALL
    SELECT file_name, line_no, 'dob', 'date', t_dob
    FROM member_conv WHERE count_ok AND t_dob IS NOT NULL AND v_dob IS NULL
)
