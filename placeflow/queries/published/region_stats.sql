SELECT (3 - grouping(region) - grouping(city) - grouping(category))::INTEGER AS depth, region, city, category,
    count(*) AS places, avg(waiting) AS avg_waiting, avg(rating) FILTER (rating > 0) AS avg_rating
FROM app_places
GROUP BY ROLLUP (region, city, category)
HAVING count(*) > 0
