SELECT * EXCLUDE (run_no) FROM {events_by_run} WHERE run_no = 3
