SELECT if(line_no = 1, title || chr(10), '') || '- ' || label || ' at ' || local_time AS text
FROM {health_report}
JOIN (VALUES ('failed_job', 'Failed jobs'), ('failed_task', 'Failed tasks'), ('long_running', 'Long-running jobs'))
    titles(section, title) USING (section)
ORDER BY section, line_no
