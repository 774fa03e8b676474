WITH banded AS (
    SELECT id, waiting,
        CASE WHEN rating > 0 AND rating <= 5 THEN rating - rating % 0.5 END::DECIMAL(3, 1) AS rating_band,
        hour(make_timestamp(epoch_us(calculation_timestamp)) + INTERVAL 9 HOUR)::INTEGER AS local_hour,
        count(*) OVER (PARTITION BY rating_band, local_hour, id) AS own_readings
    FROM {readings_as_of_crawl}
    WHERE waiting IS NOT NULL
)
SELECT rating_band, local_hour, count(*) AS readings, count(DISTINCT id) AS places, avg(waiting) AS avg_waiting,
    sum(waiting / own_readings) / count(DISTINCT id) AS avg_place_waiting
FROM banded
GROUP BY ALL
