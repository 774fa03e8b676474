SELECT (3 - grouping(region) - grouping(city) - grouping(category))::INTEGER AS depth, region, city, category,
    count(DISTINCT search_id) AS searches, count(DISTINCT user_id) AS users, count(DISTINCT restaurant_id) AS places
FROM map_searches LEFT JOIN app_places USING (restaurant_id)
GROUP BY ROLLUP (region, city, category)
HAVING count(*) > 0
