SELECT file_id, line_no, raw_line, reason, column_name
FROM ${judged_lines} JOIN usage_lines USING (file_id, line_no)
WHERE reason IS NOT NULL
