SELECT written_day, local_day, count(*) AS n_samples, count(DISTINCT source_file) AS n_files,
       min(strftime(local_clock, '%H:%M:%S')) AS first_clock,
       max(strftime(local_clock, '%H:%M:%S')) AS last_clock,
       ((epoch(timezone('America/Anchorage', (local_day + 1)::TIMESTAMP))
         - epoch(timezone('America/Anchorage', local_day::TIMESTAMP))) / 3600)::INTEGER
           AS local_day_hours
FROM samples GROUP BY written_day, local_day
