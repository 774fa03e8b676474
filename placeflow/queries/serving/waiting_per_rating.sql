SELECT category, region, rating, waiting, rec_quality, rec_balanced, rec_convenience, cluster FROM {map_search_model}
