WITH events AS (
    SELECT run_no, restaurant_id, (make_timestamp(epoch_us(measured_at)) + INTERVAL 9 HOUR)::DATE AS day
    FROM {added_events}
), crawls AS {added_crawls},
stored(model, added_in, restaurant_id, day) AS (
    SELECT 'waiting_events', * FROM events
    UNION ALL SELECT 'waiting_daily', min(run_no), restaurant_id, day FROM events GROUP BY restaurant_id, day
    UNION ALL SELECT 'rating_history', run_no, id, update_time FROM crawls
    UNION ALL SELECT 'name_history', run_no, id, update_time FROM crawls
)
SELECT run_no, models.model, count(restaurant_id) AS row_count, count(DISTINCT restaurant_id) AS place_count,
    max(day) AS newest_day
FROM {history_runs}
CROSS JOIN (VALUES ('waiting_events'), ('waiting_daily'), ('rating_history'), ('name_history')) models(model)
LEFT JOIN stored ON stored.model = models.model AND added_in <= run_no
GROUP BY ALL
