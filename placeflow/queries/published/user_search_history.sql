WITH flagged AS (
    SELECT *, coalesce(epoch_us(searched_at) - epoch_us(lag(searched_at) OVER own) > 30 * 60e6, true) AS opens
    FROM (SELECT DISTINCT * FROM map_searches WHERE user_id IS NOT NULL)
    WINDOW own AS (PARTITION BY user_id ORDER BY searched_at, search_id)
), numbered AS (
    SELECT *,
        count_if(opens) OVER (PARTITION BY user_id ORDER BY searched_at, search_id)::INTEGER AS session_no,
        row_number() OVER (PARTITION BY user_id, restaurant_id ORDER BY searched_at, search_id) = 1 AS is_first
    FROM flagged
)
SELECT user_id, session_no, min(searched_at) AS started_at, max(searched_at) AS ended_at, count(*) AS searches,
    count(DISTINCT restaurant_id) AS places,
    count(restaurant_id) FILTER (is_first) AS new_places,
    last(restaurant_id ORDER BY searched_at, search_id) FILTER (restaurant_id IS NOT NULL) AS last_restaurant_id
FROM numbered
GROUP BY user_id, session_no
