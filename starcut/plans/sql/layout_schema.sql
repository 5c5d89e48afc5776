SELECT layout_name,
       (row_number() OVER (PARTITION BY layout_name ORDER BY line_no))::INTEGER AS ordinal,
       string_split(value, ';')[2] AS name,
       CASE lower(trim(string_split(value, ';')[5]))
            WHEN 'int' THEN 'int' WHEN 'long' THEN 'bigint' WHEN 'float' THEN 'float'
            WHEN 'double' THEN 'double' WHEN 'date' THEN 'date' ELSE 'string' END AS data_type,
       nullif(string_split(value, ';')[6], '') AS format
FROM (SELECT DISTINCT layout_name, line_no, value FROM layout_lines) l
WHERE NOT starts_with(value, '#')
