SELECT region, city, strategy,
    row_number() OVER (PARTITION BY region, city, strategy ORDER BY score DESC, restaurant_id)::INTEGER AS place_no,
    restaurant_id, name, score, waiting
FROM app_places UNPIVOT (
    score FOR strategy IN (rec_quality AS quality, rec_balanced AS balanced, rec_convenience AS convenience)
)
QUALIFY place_no <= 10
