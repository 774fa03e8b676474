WITH arrivals(source, day, loaded_at) AS (
    SELECT 'place_raw', update_time, loaded_at FROM place_raw
    UNION ALL
    SELECT 'waiting_readings', (make_timestamp(epoch_us(calculation_timestamp)) + INTERVAL 9 HOUR)::DATE, loaded_at
    FROM waiting_readings
)
SELECT source, ((make_timestamp(epoch_us(loaded_at)) + INTERVAL 9 HOUR)::DATE - day)::INTEGER AS days_late,
    count(*) AS row_count
FROM arrivals
GROUP BY ALL
