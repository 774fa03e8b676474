SELECT readings.id, calculation_timestamp, waiting, update_time AS crawl_date, place_name, rating
FROM {settled_readings} readings
ASOF LEFT JOIN {settled_crawls} crawls ON readings.id = crawls.id AND local_time::DATE >= update_time
