SELECT to_timestamp((floor(epoch(start_date) / 600) - back) * 600) AS window_start,
    window_start + INTERVAL 60 MINUTE AS window_end, dag_id,
    count(*) AS failed_tasks, min(start_date) AS first_failure, max(start_date) AS last_failure
FROM task_runs, range(6) windows(back)
WHERE state = 'failed' AND start_date IS NOT NULL
GROUP BY window_start, dag_id
