WITH histories AS (
    SELECT run_no, id AS restaurant_id, update_time AS changed_at,
        lag(rating) OVER place AS prev_rating, rating AS new_rating, new_rating - prev_rating AS rating_diff,
        lag(place_name) OVER place AS prev_name, place_name AS new_name
    FROM {crawls_by_run}
    WINDOW place AS (PARTITION BY run_no, id ORDER BY update_time)
), compared AS (
    SELECT *,
        (prev_rating, new_rating, prev_name, new_name) IS DISTINCT FROM
            lag((prev_rating, new_rating, prev_name, new_name)) OVER runs AS written
    FROM histories
    WINDOW runs AS (PARTITION BY restaurant_id, changed_at ORDER BY run_no)
)
SELECT * EXCLUDE (run_no, written),
    max(run_no) FILTER (written) OVER (PARTITION BY restaurant_id, changed_at) AS written_in
FROM compared
QUALIFY run_no = 3
