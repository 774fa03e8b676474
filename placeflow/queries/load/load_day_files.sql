WITH checked AS {checked_lines}
SELECT * EXCLUDE (file_name, line_no, file_date, line, reason)
FROM checked
WHERE file_date = (
    SELECT max(file_date) FROM day_file_lines
    WHERE file_date NOT IN (SELECT file_date FROM checked WHERE reason IS NOT NULL)
)
