WITH runs AS (
    SELECT *,
        count(*) FILTER (state = 'success') OVER (
            PARTITION BY dag_id ORDER BY start_date, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS earlier_successes
    FROM job_runs
    WHERE start_date IS NOT NULL AND state IN ('failed', 'success')
)
SELECT first(run_id ORDER BY start_date, run_id) AS first_run_id, dag_id, min(start_date) AS started_at,
    count(*) FILTER (state = 'failed') AS failed_runs, min(start_date) FILTER (state = 'success') AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS outage_seconds
FROM runs
GROUP BY dag_id, earlier_successes
HAVING failed_runs > 0
