SELECT source_file, slot, channel, date, true_snow_depth_cm, count(*) AS n_readings,
       avg(temp) AS mean_temp, min(temp) AS min_temp, max(temp) AS max_temp
FROM readings r JOIN site_labels l ON l.site_key = r.site_key AND l.date = r.local_day GROUP BY ALL
