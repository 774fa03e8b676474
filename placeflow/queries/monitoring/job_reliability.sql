SELECT dag_id,
    date_trunc('week', make_timestamp(epoch_us(coalesce(start_date, logical_date))) + INTERVAL 9 HOUR)::DATE
        AS week_start,
    count(*) AS runs,
    count(*) FILTER (state = 'failed') AS failed_runs,
    avg(CASE state WHEN 'failed' THEN 1 WHEN 'success' THEN 0 END) AS failure_rate,
    avg(seconds) FILTER (seconds >= 0) AS avg_seconds,
    max(seconds) FILTER (seconds >= 0) AS max_seconds,
    count(*) FILTER (seconds >= 1800) AS long_runs
FROM (SELECT *, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS seconds FROM job_runs)
GROUP BY ALL
