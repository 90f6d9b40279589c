SELECT feature, count(value) AS n_observed, count(*) - count(value) AS n_missing,
       median(value) AS median_value, count(value) > 0 AS is_kept,
       if(is_kept, row_number() OVER (PARTITION BY count(value) > 0 ORDER BY feature) - 1, NULL)::INTEGER
           AS feature_index
FROM extended_training GROUP BY feature
