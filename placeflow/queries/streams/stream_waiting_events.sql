SELECT * FROM {waiting_events}
