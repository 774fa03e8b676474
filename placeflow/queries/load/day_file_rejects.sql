SELECT file_name, line_no, file_date, reason, line FROM {checked_lines} WHERE reason IS NOT NULL
