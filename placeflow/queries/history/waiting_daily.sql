SELECT (make_timestamp(epoch_us(measured_at)) + INTERVAL 9 HOUR)::DATE AS snapshot_date, restaurant_id,
    avg(waiting_count) AS avg_waiting, max(waiting_count) AS max_waiting, count(*) AS waiting_event_count
FROM {waiting_events}
GROUP BY ALL
