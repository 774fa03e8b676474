-- The nearest centroid of each place at each crawl.
WITH distances AS (
    SELECT id, update_time, cluster,
        coalesce(sum((item - coalesce(coordinate, 0)) ** 2 ORDER BY column_no, column_name), 0) AS squared_distance
    FROM (SELECT DISTINCT id, update_time FROM place_raw)
    CROSS JOIN (SELECT DISTINCT cluster FROM model_centroids)
    LEFT JOIN {scaled_items} USING (id, update_time)
    LEFT JOIN model_centroids USING (cluster, column_name)
    GROUP BY id, update_time, cluster
    HAVING count(item) = count(column_no)
)
SELECT *
FROM {measured_crawls} LEFT JOIN distances USING (id, update_time)
QUALIFY row_number() OVER (PARTITION BY id, update_time ORDER BY squared_distance, cluster) = 1
