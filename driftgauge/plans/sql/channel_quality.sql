SELECT source_file, channel, count(temp) AS n_numbers,
       count(*) FILTER (temp IS NULL AND NOT is_bad_cell) AS n_missing,
       count(*) FILTER (is_bad_cell) AS n_bad,
       count(temp) FILTER (instant IS NOT NULL) AS n_readings,
       min(instant) FILTER (temp IS NOT NULL) AS first_reading_at,
       max(instant) FILTER (temp IS NOT NULL) AS last_reading_at,
       n_bad > 0 AS is_dropped
FROM all_channels SEMI JOIN files USING (source_file)
LEFT JOIN channel_cells USING (source_file, channel)
GROUP BY source_file, channel
