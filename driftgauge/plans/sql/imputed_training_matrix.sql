SELECT site_id, source_file, slot, date, true_snow_depth_cm,
       coalesce(list(coalesce(value, median_value) ORDER BY feature) FILTER (median_value IS NOT NULL), [])
           AS features,
       (count(median_value) - count(value))::INTEGER AS n_filled
FROM extended_training LEFT JOIN kept_features USING (feature) GROUP BY ALL
