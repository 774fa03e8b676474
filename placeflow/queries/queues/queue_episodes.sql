WITH linked AS (
    SELECT *,
        lag(waiting) OVER place > 0 AND local_time <= lag(local_time) OVER place + INTERVAL 90 MINUTE AS continues
    FROM {settled_readings}
    WINDOW place AS (PARTITION BY id ORDER BY local_time)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY id ORDER BY local_time) AS episode
    FROM linked
    WHERE waiting > 0
)
SELECT id, min(calculation_timestamp) AS started_at, max(calculation_timestamp) AS ended_at, count(*) AS readings,
    max(waiting) AS peak_waiting, first(calculation_timestamp ORDER BY waiting DESC, local_time) AS peak_at
FROM numbered
GROUP BY id, episode
