WITH events AS {events_by_run}
SELECT run_no, event_id,
    CASE WHEN old.restaurant_id IS NULL THEN 'insert' WHEN new.restaurant_id IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    coalesce(old.restaurant_id, new.restaurant_id) AS restaurant_id,
    coalesce(old.measured_at, new.measured_at) AS measured_at,
    old.waiting_count AS old_count, new.waiting_count AS new_count
FROM (SELECT * REPLACE (run_no + 1 AS run_no) FROM events WHERE run_no < 3) old
FULL JOIN events new USING (run_no, event_id)
WHERE action <> 'update' OR old_count IS DISTINCT FROM new_count
