SELECT * EXCLUDE (file_name, line_no, file_date, line, reason), file_date
FROM {checked_lines}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_date DESC, file_name, line_no) = 1
