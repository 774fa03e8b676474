WITH spans AS (
    SELECT id, waiting, local_time AS since,
        least(lead(local_time) OVER (PARTITION BY id ORDER BY local_time), local_time + INTERVAL 60 MINUTE) AS until
    FROM {settled_readings}
), pieces AS (
    SELECT id, waiting, since::DATE + ahead AS local_day,
        epoch_us(least(until, local_day + 1)) - epoch_us(greatest(since, local_day)) AS micros
    FROM spans, (VALUES (0), (1)) days(ahead)
)
SELECT id, local_day, sum(micros)::BIGINT AS covered_micros, sum(waiting::HUGEINT * micros) / sum(micros) AS avg_waiting
FROM pieces
WHERE waiting IS NOT NULL AND micros > 0
GROUP BY ALL
