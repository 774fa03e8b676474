SELECT changed_at, if(rating_diff > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY changed_at, direction ORDER BY abs(rating_diff) DESC, restaurant_id)::INTEGER
        AS place_no,
    restaurant_id, prev_rating, new_rating, rating_diff
FROM {rating_history}
WHERE prev_rating > 0 AND prev_rating <= 5 AND new_rating > 0 AND new_rating <= 5 AND rating_diff <> 0
QUALIFY place_no <= 20
