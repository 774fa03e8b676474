SELECT md5(id || '-' || coalesce(rating::VARCHAR, '_dbt_utils_surrogate_key_null_') || '-' || update_time)
        AS rating_history_id,
    id AS restaurant_id, lag(rating) OVER (PARTITION BY id ORDER BY update_time) AS prev_rating,
    rating AS new_rating, update_time AS changed_at, new_rating - prev_rating AS rating_diff
FROM {settled_crawls}
