WITH clocks AS (
    SELECT source_file, line_no, instant < first(instant) OVER by_line - INTERVAL 30 DAYS AS is_early,
           instant < lag(instant) OVER by_line - INTERVAL 30 DAYS AS steps_back
    FROM samples WINDOW by_line AS (PARTITION BY source_file ORDER BY line_no)
),
resets AS (
    SELECT source_file, line_no,
           is_early AND bool_or(is_early AND steps_back) OVER (PARTITION BY source_file ORDER BY line_no) AS is_reset
    FROM clocks
),
swings AS (
    SELECT source_file, channel, height_m, local_day, max(temp) - min(temp) AS swing
    FROM readings GROUP BY ALL HAVING count(*) >= 4
),
stuck AS (
    SELECT DISTINCT source_file, s.channel, local_day, true AS is_stuck
    FROM swings s JOIN swings b USING (source_file, local_day)
    WHERE s.swing = 0 AND b.swing > 1 AND b.height_m < s.height_m
),
screened AS (
    SELECT source_file, local_day, channel, instant, line_no, temp,
           CASE WHEN is_reset THEN 'reset'
                WHEN temp IN (85, -127) THEN 'fault_code'
                WHEN line_no > min(line_no) OVER (PARTITION BY source_file, channel, instant, temp) THEN 'repeat'
                WHEN is_stuck THEN 'stuck' END AS first_flag
    FROM readings JOIN resets USING (source_file, line_no) LEFT JOIN stuck USING (source_file, channel, local_day)
),
flagged AS (
    SELECT *, temp - lag(temp) OVER in_time AS rise, temp - lead(temp) OVER in_time AS fall,
           coalesce(first_flag, if(rise > 20 AND fall > 20 OR rise < -20 AND fall < -20, 'spike', 'accepted')) AS flag,
           CASE WHEN flag = 'accepted' THEN temp END AS accepted
    FROM screened WINDOW in_time AS (PARTITION BY source_file, channel, first_flag ORDER BY instant, line_no)
)
SELECT source_file, local_day AS date, channel, count(*) AS n_readings,
       count(*) FILTER (flag = 'reset') AS n_reset, count(*) FILTER (flag = 'fault_code') AS n_fault_code,
       count(*) FILTER (flag = 'repeat') AS n_repeat, count(*) FILTER (flag = 'stuck') AS n_stuck,
       count(*) FILTER (flag = 'spike') AS n_spike, count(accepted) AS n_accepted,
       avg(accepted) AS mean_temp, min(accepted) AS min_temp, max(accepted) AS max_temp, var_samp(accepted) AS var_temp
FROM flagged GROUP BY ALL
