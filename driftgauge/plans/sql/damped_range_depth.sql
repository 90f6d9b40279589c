WITH swings AS (
    SELECT source_file, site_key, local_day AS date, channel, height_m, height_rank,
           max(temp) - min(temp) AS swing
    FROM readings WHERE height_m >= 0 GROUP BY ALL HAVING count(*) >= 4
),
placed AS (
    SELECT *, count(*) OVER that_day AS n, arg_max(swing, height_rank) OVER that_day AS air_range,
           lag(height_m) OVER (that_day ORDER BY height_rank) AS height_below
    FROM swings WINDOW that_day AS (PARTITION BY source_file, date)
)
SELECT source_file, date, n::INTEGER AS n_channels, air_range, channel AS exposed_channel,
       coalesce(50 * (height_m + height_below), 0) AS estimated_depth_cm, measured_depth_cm
FROM placed
LEFT JOIN (SELECT site_key, date, avg(true_snow_depth_cm) AS measured_depth_cm
           FROM site_labels GROUP BY ALL) USING (site_key, date)
WHERE n >= 2 AND 2 * swing >= air_range
QUALIFY row_number() OVER (PARTITION BY source_file, date ORDER BY height_rank) = 1
