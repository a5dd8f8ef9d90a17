SELECT * EXCLUDE (pair_set, relevance) FROM pair_features WHERE pair_set = 'test'
