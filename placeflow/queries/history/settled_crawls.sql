SELECT * FROM place_raw QUALIFY row_number() OVER (PARTITION BY id, update_time ORDER BY record_id) = 1
