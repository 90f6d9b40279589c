SELECT source_file, r.local_day AS date, channel, count(*) AS n_readings, avg(r.temp) AS mean_temp,
       min(r.temp) AS min_temp, max(r.temp) AS max_temp, var_samp(r.temp) AS var_temp,
       avg(gradient) AS gradient_mean
FROM readings r LEFT JOIN all_gradients USING (source_file, line_no, channel) GROUP BY ALL
