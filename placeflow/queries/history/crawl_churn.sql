WITH crawls AS (SELECT *, min(update_time) OVER (PARTITION BY id) AS first_crawl FROM {settled_crawls}),
days AS (SELECT update_time, lag(update_time) OVER (ORDER BY update_time) AS previous FROM crawls GROUP BY update_time)
SELECT update_time,
    count(now.id) AS places,
    count(*) FILTER (now.first_crawl = update_time) AS new_places,
    count(*) FILTER (now.first_crawl < update_time AND before.id IS NULL) AS returned_places,
    count(*) FILTER (now.id IS NULL) AS gone_places,
    count(*) FILTER (now.id = before.id AND now.place_name IS DISTINCT FROM before.place_name) AS renamed,
    count(*) FILTER (now.id = before.id AND now.rating IS DISTINCT FROM before.rating) AS rerated
FROM crawls now
FULL JOIN (
    SELECT days.update_time, id, place_name, rating FROM days JOIN crawls ON crawls.update_time = previous
) before USING (update_time, id)
GROUP BY update_time
