SELECT * EXCLUDE (is_auxiliary) FROM extended_features WHERE NOT is_auxiliary
