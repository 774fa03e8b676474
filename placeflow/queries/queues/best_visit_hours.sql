WITH hours AS (
    SELECT id, hour(local_time)::INTEGER AS hour, sum(waiting) / count(*) AS mean
    FROM {settled_readings}
    WHERE waiting IS NOT NULL AND current_visitors >= 1
    GROUP BY ALL
)
SELECT id, count(*)::INTEGER AS hours_seen,
    first(hour ORDER BY mean, hour) AS quiet_hour, min(mean) AS quiet_waiting,
    first(hour ORDER BY mean DESC, hour) AS busy_hour, max(mean) AS busy_waiting
FROM hours
GROUP BY id
