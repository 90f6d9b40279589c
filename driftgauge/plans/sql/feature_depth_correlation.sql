WITH fitted AS (
    SELECT feature, count(value) AS n_rows, corr(true_snow_depth_cm, value) AS r,
           regr_slope(true_snow_depth_cm, value) AS slope,
           max(value) - min(value) >= 1e-9
               AND max(true_snow_depth_cm + 0 * value) - min(true_snow_depth_cm + 0 * value) >= 1e-9
               AS both_vary
    FROM extended_training GROUP BY feature
)
SELECT feature, n_rows, if(both_vary, r, NULL) AS correlation, if(both_vary, slope, NULL) AS slope_cm
FROM fitted
