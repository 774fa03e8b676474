WITH counts AS (
    SELECT checked_at,
        (
            SELECT count(*) FROM job_runs
            WHERE state = 'failed' AND end_date <= checked_at AND logical_date >= checked_at - INTERVAL 60 MINUTE
        ) AS failed_jobs,
        (
            SELECT count(*) FROM task_runs
            WHERE state = 'failed' AND end_date <= checked_at AND start_date >= checked_at - INTERVAL 60 MINUTE
        ) AS failed_tasks,
        (
            SELECT count(*) FROM job_runs
            WHERE start_date <= checked_at - INTERVAL 30 MINUTE
                AND coalesce(end_date, CASE WHEN state = 'running' THEN TIMESTAMPTZ 'infinity' END) > checked_at
        ) AS long_running
    FROM generate_series(TIMESTAMPTZ '2025-01-06 00:00:00+00', TIMESTAMPTZ '2025-02-17 03:00:00+00', INTERVAL 10 MINUTE)
        checks(checked_at)
)
SELECT *, failed_jobs + failed_tasks + long_running > 0 AS would_alert FROM counts
