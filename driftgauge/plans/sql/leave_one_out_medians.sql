SELECT source_file, slot, date, feature, count(value) OVER other_rows AS n_others,
       median(value) OVER other_rows AS fold_median
FROM extended_training
WINDOW other_rows AS (
    PARTITION BY feature ORDER BY source_file, slot, date
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
