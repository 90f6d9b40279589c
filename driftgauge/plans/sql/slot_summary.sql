SELECT slot, slots.date, count(true_snow_depth_cm) AS n_numbers,
       count(row_no) - count(text) AS n_missing, count(text) - n_numbers AS n_other,
       count(*) FILTER (true_snow_depth_cm = 0) AS n_snow_free, avg(true_snow_depth_cm) AS mean_cm,
       median(true_snow_depth_cm) AS median_cm, max(true_snow_depth_cm) AS max_cm
FROM slots LEFT JOIN (FROM sheet_cells WHERE row_no = first_row_no) USING (slot)
LEFT JOIN present ON text = actual_text
GROUP BY slot, slots.date
