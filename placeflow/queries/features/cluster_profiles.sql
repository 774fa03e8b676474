WITH features AS {static_features}
SELECT cluster, count(*) AS places, avg(base_population) AS avg_population, avg(quality_score) AS avg_quality,
    [
        avg(time0), avg(time1), avg(time2), avg(time3), avg(time4), avg(time5), avg(time6), avg(time7), avg(time8),
        avg(time9), avg(time10), avg(time11), avg(time12), avg(time13), avg(time14), avg(time15), avg(time16),
        avg(time17), avg(time18), avg(time19), avg(time20), avg(time21), avg(time22), avg(time23)
    ] AS avg_levels,
    (
        SELECT category FROM features member
        WHERE member.cluster IS NOT DISTINCT FROM features.cluster AND category IS NOT NULL
        GROUP BY category ORDER BY count(*) DESC, category LIMIT 1
    ) AS top_category
FROM features
GROUP BY cluster
