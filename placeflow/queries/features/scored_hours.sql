-- Expected figures of every place in every hour.
WITH hours AS (
    SELECT id, hour::INTEGER AS local_hour, levels[hour + 1]::INTEGER AS level,
        base_population::DECIMAL(18, 4)::DOUBLE AS population, quality_score::DECIMAL(18, 4)::DOUBLE AS q
    FROM {measured_crawls}, range(24) day(hour)
    WHERE is_current
), ratios AS (
    SELECT *, (level - min(level) OVER places) / greatest(max(level) OVER places - min(level) OVER places, 1) AS r
    FROM hours
    WINDOW places AS (PARTITION BY local_hour)
), queues AS (
    SELECT *, population * 2.5 * r AS v,
        CASE WHEN v < 1 THEN 0 WHEN v >= 1 THEN least(trunc(v * (0.2 + r ** 2 * 0.8)), floor(v)) END AS w
    FROM ratios
)
SELECT id, local_hour, r AS hour_ratio, v AS current_visitors, w::INTEGER AS waiting,
    0.6 * q / nullif(q + 10, 0) + 0.2 * v / (v + 20) - 0.2 * w / (w + 10) AS rec_quality,
    0.4 * q / nullif(q + 10, 0) + 0.35 * v / (v + 20) - 0.25 * w / (w + 10) AS rec_balanced,
    0.3 * q / nullif(q + 10, 0) + 0.2 * v / (v + 20) - 0.5 * w / (w + 10) AS rec_convenience
FROM queues
