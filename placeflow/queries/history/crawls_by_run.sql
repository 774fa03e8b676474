SELECT * FROM {history_runs} JOIN place_raw ON loaded_at < cutoff
QUALIFY row_number() OVER (PARTITION BY run_no, id, update_time ORDER BY record_id) = 1
