SELECT crawl_date, id, query, place_name, category_name, category_group_code, address_name, phone, x, y,
    count(*) OVER (PARTITION BY crawl_date, id) AS hit_count
FROM {search_hits}
WHERE id IS NOT NULL AND category_group_code = 'FD6'
QUALIFY row_number() OVER (PARTITION BY crawl_date, id ORDER BY request_id, hit_no) = 1
