SELECT id, update_time, hours_valid, breakfast, lunch, dinner, late_night, over_night FROM {measured_crawls}
