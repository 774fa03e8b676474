SELECT id, coalesce(raw.n, 0) AS raw_rows, coalesce(readings.n, 0) AS reading_rows, app.n IS NOT NULL AS in_app,
    last_crawl, last_reading
FROM (SELECT id, count(*) AS n, max(update_time) AS last_crawl FROM place_raw GROUP BY id) raw
FULL JOIN (
    SELECT id, count(*) AS n, max(calculation_timestamp) AS last_reading FROM waiting_readings GROUP BY id
) readings USING (id)
FULL JOIN (SELECT restaurant_id AS id, 1 AS n FROM app_places) app USING (id)
WHERE raw.n + readings.n + app.n IS NULL
