SELECT one.restaurant_id,
    row_number() OVER (PARTITION BY one.restaurant_id ORDER BY other.rec_convenience DESC, other.restaurant_id)::INTEGER
        AS choice_no,
    other.restaurant_id AS alternative_id, other.waiting AS alternative_waiting, round(metres)::INTEGER AS distance_m
FROM {place_distances}
WHERE metres <= 500 AND one.waiting > 0 AND other.waiting < one.waiting AND other.cluster = one.cluster
    AND other.rec_convenience IS NOT NULL
QUALIFY choice_no <= 3
