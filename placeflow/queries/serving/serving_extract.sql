SELECT id AS restaurant_id, * EXCLUDE (id) FROM {map_search} ORDER BY id
