WITH damped AS (
    SELECT source_file, channel, local_day, count(*) AS n, sum(temp) AS total
    FROM readings GROUP BY ALL HAVING count(*) >= 4 AND max(temp) - min(temp) <= 1
),
starts AS (
    SELECT source_file, channel, local_day AS start_day FROM damped
    EXCEPT
    SELECT source_file, channel, local_day + 1 FROM damped
)
SELECT d.source_file, d.channel, start_day, max(local_day) AS end_day, count(*)::INTEGER AS n_days,
       sum(total) / sum(n) AS mean_temp
FROM damped d ASOF JOIN starts s
  ON s.source_file = d.source_file AND s.channel = d.channel AND d.local_day >= s.start_day
GROUP BY ALL
