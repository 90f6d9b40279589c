WITH gaps AS (
    SELECT source_file, instant AS silent_from, lead(instant) OVER in_time AS silent_to,
           epoch_us(lead(instant) OVER in_time) - epoch_us(instant) AS gap_us,
           lead(local_day) OVER in_time - local_day AS days_apart
    FROM (SELECT DISTINCT source_file, instant, local_day FROM samples)
    WINDOW in_time AS (PARTITION BY source_file ORDER BY instant)
)
SELECT source_file, silent_from, silent_to, gap_us / 1e6 AS gap_seconds,
       median(gap_us) OVER that_file / 1e6 AS usual_seconds,
       greatest(days_apart - 1, 0)::INTEGER AS n_lost_days
FROM gaps WINDOW that_file AS (PARTITION BY source_file)
QUALIFY gap_us > 3 * median(gap_us) OVER that_file
