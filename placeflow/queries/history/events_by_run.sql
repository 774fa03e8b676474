-- For each run, the events of all the readings that it sees.
WITH seen AS (
    SELECT * FROM {history_runs} JOIN waiting_readings ON loaded_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY run_no, id, calculation_timestamp ORDER BY reading_id DESC) = 1
)
SELECT run_no,
    md5(id || '-' || strftime(make_timestamp(epoch_us(calculation_timestamp)), '%Y-%m-%d %H:%M:%S.%f')) AS event_id,
    id AS restaurant_id, waiting AS waiting_count, calculation_timestamp AS measured_at
FROM seen
WINDOW place AS (PARTITION BY run_no, id ORDER BY calculation_timestamp)
QUALIFY lag(waiting) OVER place IS NULL OR lag(waiting) OVER place <> waiting
