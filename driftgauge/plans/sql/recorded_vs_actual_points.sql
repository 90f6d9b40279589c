SELECT *, if(recorded_cm < 0, 0, recorded_cm) AS floored_cm,
       min(least(true_snow_depth_cm, recorded_cm)) FILTER (recorded_cm IS NOT NULL) OVER () AS axis_min,
       max(greatest(true_snow_depth_cm, recorded_cm)) FILTER (recorded_cm IS NOT NULL) OVER () AS axis_max
FROM site_labels
