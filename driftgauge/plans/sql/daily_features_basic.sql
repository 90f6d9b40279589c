SELECT * FROM basic_features
