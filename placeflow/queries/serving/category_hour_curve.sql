WITH levels AS (
    SELECT category, hour_column[5:]::INTEGER AS local_hour, level
    FROM {visitors_by_category} UNPIVOT (level FOR hour_column IN (COLUMNS('^time')))
)
SELECT category, local_hour, count(*) AS places, avg(level) AS avg_level,
    row_number() OVER (PARTITION BY category ORDER BY sum(level) DESC, local_hour) = 1 AS is_peak
FROM levels
GROUP BY category, local_hour
