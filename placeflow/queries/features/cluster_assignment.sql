SELECT id, cluster, squared_distance FROM {labelled_crawls} WHERE is_current
