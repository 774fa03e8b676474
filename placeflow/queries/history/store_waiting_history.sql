SELECT local_time::DATE AS local_day, count(*) AS readings, count(DISTINCT id) AS places,
    coalesce(sum(waiting), 0)::BIGINT AS total_waiting,
    max((SELECT min(run_no) FROM {history_runs} WHERE loaded_at < cutoff)) AS last_run
FROM {settled_readings}
GROUP BY local_day
