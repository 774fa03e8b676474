SELECT md5(id || '-' || coalesce(place_name, '_dbt_utils_surrogate_key_null_') || '-' || update_time)
        AS name_history_id,
    id AS restaurant_id, lag(place_name) OVER (PARTITION BY id ORDER BY update_time) AS prev_name,
    place_name AS new_name, update_time AS changed_at
FROM {settled_crawls}
