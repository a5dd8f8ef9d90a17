SELECT * EXCLUDE (pair_set) FROM pair_features WHERE pair_set = 'train'
