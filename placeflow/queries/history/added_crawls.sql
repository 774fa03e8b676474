-- The crawls that each run adds beyond the high-water mark.
WITH crawls AS {crawls_by_run},
after_one AS (FROM crawls WHERE run_no = 1),
after_two AS (
    FROM after_one UNION ALL FROM crawls WHERE run_no = 2 AND update_time > (SELECT max(update_time) FROM after_one)
)
FROM after_two UNION ALL FROM crawls WHERE run_no = 3 AND update_time > (SELECT max(update_time) FROM after_two)
