SELECT * EXCLUDE (local_hour), TIMESTAMPTZ '2025-02-17 03:00:00+00' AS calculation_timestamp
FROM {scored_hours}
WHERE local_hour = 12
