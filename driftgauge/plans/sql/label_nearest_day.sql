SELECT source_file, slot, date, true_snow_depth_cm, local_day AS nearest_day,
       (local_day - date)::INTEGER AS offset_days, coalesce(n, 0) AS n_samples
FROM files JOIN site_labels USING (site_key)
LEFT JOIN (SELECT source_file, local_day, count(*) AS n FROM samples GROUP BY ALL) USING (source_file)
QUALIFY row_number() OVER (PARTITION BY source_file, slot ORDER BY abs(local_day - date), local_day) = 1
