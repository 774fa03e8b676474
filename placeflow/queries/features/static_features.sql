SELECT * EXCLUDE (update_time), TIMESTAMPTZ '2025-02-17 03:00:00+00' AS calculated_at FROM {stream_place_features}
