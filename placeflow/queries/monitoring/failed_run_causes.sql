WITH causes AS (
    SELECT * FROM task_runs WHERE state = 'failed'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY start_date NULLS LAST, task_run_id) = 1
)
SELECT runs.run_id, runs.dag_id,
    (SELECT count(*) FROM task_runs WHERE run_id = runs.run_id AND state = 'failed') AS failed_tasks,
    (SELECT count(*) FROM task_runs WHERE run_id = runs.run_id AND state = 'upstream_failed') AS blocked_tasks,
    causes.task_id AS cause_task, causes.try_number AS cause_tries, causes.start_date AS cause_started
FROM job_runs runs LEFT JOIN causes USING (run_id)
WHERE runs.state = 'failed'
