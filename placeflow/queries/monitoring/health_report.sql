WITH lines(section, line_no, source_id, label, moment) AS (
    SELECT 'failed_job', row_number() OVER (ORDER BY logical_date DESC, run_id), run_id, dag_id, logical_date
    FROM job_runs WHERE state = 'failed' AND logical_date >= TIMESTAMPTZ '2025-02-17 02:00:00+00'
    UNION ALL
    SELECT 'failed_task', row_number() OVER (ORDER BY start_date DESC, task_run_id), task_run_id,
        dag_id || '.' || task_id, start_date
    FROM task_runs WHERE state = 'failed' AND start_date >= TIMESTAMPTZ '2025-02-17 02:00:00+00'
    UNION ALL
    SELECT 'long_running', row_number() OVER (ORDER BY start_date, run_id), run_id, dag_id, start_date
    FROM job_runs WHERE state = 'running' AND start_date <= TIMESTAMPTZ '2025-02-17 02:30:00+00'
)
SELECT section, line_no, source_id, label,
    strftime(make_timestamp(epoch_us(moment)) + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M:%S') AS local_time
FROM lines
