WITH ranked AS (
    SELECT *, count(DISTINCT temp) OVER same_instant > 1 AS is_conflict,
           row_number() OVER (
               same_instant ORDER BY received_us DESC NULLS LAST, source_file DESC, line_no DESC
           ) = 1 AS is_kept
    FROM readings WHERE site_key IS NOT NULL
    WINDOW same_instant AS (PARTITION BY site_key, channel, instant)
)
SELECT site_key, local_day AS date, channel, count(*) FILTER (is_kept) AS n_readings,
       count(*) FILTER (NOT is_kept) AS n_dropped,
       count(*) FILTER (is_kept AND is_conflict) AS n_conflicts,
       avg(temp) FILTER (is_kept) AS mean_temp, min(temp) FILTER (is_kept) AS min_temp,
       max(temp) FILTER (is_kept) AS max_temp
FROM ranked GROUP BY ALL
