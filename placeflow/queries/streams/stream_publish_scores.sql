SELECT restaurant_id, waiting, rec_quality, rec_balanced, rec_convenience, NULL::TIMESTAMPTZ AS scored_at
FROM app_places
WHERE restaurant_id NOT IN (SELECT id FROM waiting_readings)
UNION ALL
SELECT * FROM {newest_scores} WHERE id IN (SELECT restaurant_id FROM app_places)
