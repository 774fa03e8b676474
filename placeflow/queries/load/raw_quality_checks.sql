WITH counts AS (
    SELECT update_time, count(*) AS row_count,
        count(*) - count(DISTINCT id) AS repeated_id,
        count(*) FILTER (regexp_full_match(coalesce(place_name, ''), '[\t-\r\x85\pZ]*')) AS name,
        count(*) FILTER (regexp_full_match(coalesce(category_name, ''), '[\t-\r\x85\pZ]*')) AS category,
        count(*) FILTER (regexp_full_match(coalesce(address_name, ''), '[\t-\r\x85\pZ]*')) AS address,
        count(*) FILTER (x IS NULL OR y IS NULL OR abs(x) > 180 OR abs(y) > 90 OR (x = 0 AND y = 0)) AS point,
        count(*) FILTER (rating IS NULL OR rating < 0 OR rating > 5) AS rating,
        count(*) FILTER (coalesce(review_count, -1) < 0 OR coalesce(blog_count, -1) < 0) AS counts,
        count(*) FILTER (profile IS NULL OR list_min(profile) < 0 OR list_max(profile) > 100) AS hours
    FROM {parsed_profiles}
    GROUP BY update_time
)
SELECT update_time, check_name, row_count, failures
FROM counts UNPIVOT (failures FOR check_name IN (repeated_id, name, category, address, point, rating, counts, hours))
