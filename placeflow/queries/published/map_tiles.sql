SELECT zoom, floor(x * factor)::INTEGER AS tile_x, floor(y * factor)::INTEGER AS tile_y,
    count(*) AS places, avg(x) AS center_x, avg(y) AS center_y, avg(waiting) AS avg_waiting,
    first(restaurant_id ORDER BY rec_balanced DESC NULLS LAST, restaurant_id) AS best_id
FROM {located_places}, (VALUES (0, 1), (1, 10), (2, 100)) zooms(zoom, factor)
GROUP BY ALL
