-- The events that each run adds beyond the high-water mark.
WITH events AS {events_by_run},
after_one AS (FROM events WHERE run_no = 1),
after_two AS (
    FROM after_one
    UNION ALL
    FROM events WHERE run_no = 2 AND measured_at > (SELECT coalesce(max(measured_at), '-infinity') FROM after_one)
)
FROM after_two
UNION ALL
FROM events WHERE run_no = 3 AND measured_at > (SELECT coalesce(max(measured_at), '-infinity') FROM after_two)
