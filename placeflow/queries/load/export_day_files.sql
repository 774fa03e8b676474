SELECT id, nullif(place_name, '') AS place_name, nullif(category_name, '') AS category_name,
    nullif(category_group_code, '') AS category_group_code, nullif(address_name, '') AS address_name,
    nullif(phone, '') AS phone, x, y, rating, review_count, blog_count,
    nullif(hourly_visit, '') AS hourly_visit, nullif(img_url, '') AS img_url, update_time
FROM {settled_crawls}
