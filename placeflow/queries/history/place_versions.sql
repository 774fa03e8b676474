WITH compared AS (
    SELECT *,
        (place_name, category_name, address_name, phone, rating) IS DISTINCT FROM
            lag((place_name, category_name, address_name, phone, rating)) OVER place AS changed
    FROM {settled_crawls}
    WINDOW place AS (PARTITION BY id ORDER BY update_time)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER place::INTEGER AS version_no, lead(update_time) OVER place AS next_crawl
    FROM compared
    WINDOW place AS (PARTITION BY id ORDER BY update_time)
)
SELECT id, version_no, place_name, category_name, address_name, phone, rating,
    min(update_time) AS valid_from, last(next_crawl ORDER BY update_time) AS valid_to, count(*) AS crawls
FROM numbered
GROUP BY ALL
