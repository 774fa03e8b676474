SELECT to_timestamp(floor(epoch(calculation_timestamp) / 3600) * 3600) AS hour_start, region,
    count(*) AS readings, count(*) FILTER (readings.waiting > 0) AS queued,
    avg(readings.waiting) AS avg_waiting, max(readings.waiting) AS max_waiting
FROM (SELECT DISTINCT * FROM waiting_readings) readings LEFT JOIN app_places ON id = restaurant_id
GROUP BY ALL
