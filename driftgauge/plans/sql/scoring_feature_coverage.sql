SELECT feature, train_min, train_max, (SELECT count(*) FROM scored_days) AS n_days,
       (SELECT count(*) FROM scored_days) - count(value) AS n_filled,
       count(*) FILTER (value < train_min - 1e-9) AS n_below,
       count(*) FILTER (value > train_max + 1e-9) AS n_above
FROM kept_features
LEFT JOIN (FROM extended_features SEMI JOIN scored_days USING (source_file, date)) USING (feature)
GROUP BY feature, train_min, train_max
