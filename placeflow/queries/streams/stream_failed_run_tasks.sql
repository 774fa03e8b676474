SELECT task_run_id, run_id, runs.dag_id || '.' || task_id AS label,
    coalesce(strftime(make_timestamp(epoch_us(logical_date)) + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M:%S'), '-') AS run_time,
    coalesce(strftime(make_timestamp(epoch_us(tasks.start_date)) + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M:%S'), '-')
        AS task_time
FROM task_runs tasks JOIN job_runs runs USING (run_id)
WHERE tasks.state = 'failed' AND runs.state = 'failed'
