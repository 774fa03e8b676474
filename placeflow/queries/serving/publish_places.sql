WITH batch AS {map_search}
SELECT * FROM app_places WHERE restaurant_id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT * FROM batch
