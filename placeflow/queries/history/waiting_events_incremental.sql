SELECT * EXCLUDE (run_no) FROM {added_events}
