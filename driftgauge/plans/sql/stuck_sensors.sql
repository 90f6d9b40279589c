WITH swings AS (
    SELECT source_file, channel, height_m, local_day, max(temp) - min(temp) AS swing
    FROM readings GROUP BY ALL HAVING count(*) >= 4
)
SELECT source_file, channel, count(*) AS n_days, min(local_day) AS first_day, max(local_day) AS last_day
FROM swings s
WHERE swing = 0 AND EXISTS (
    FROM swings b
    WHERE b.source_file = s.source_file AND b.local_day = s.local_day
      AND b.height_m < s.height_m AND b.swing > 1
)
GROUP BY ALL
