SELECT file_name, line_no, length(value)::INTEGER AS chars FROM member_lines
