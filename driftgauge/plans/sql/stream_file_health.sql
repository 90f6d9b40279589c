SELECT source_file, count(*) AS n_lines, count(instant) AS n_samples,
       count(*) FILTER (is_bad_time) AS n_bad_times,
       (SELECT count(*) FROM channel_cells c WHERE c.source_file = l.source_file AND is_bad_cell)
           AS n_bad_cells,
       count(*) FILTER (is_overlong) AS n_overlong,
       count(*) FILTER (received_us > epoch_us(instant + INTERVAL 48 HOURS)) AS n_late,
       max(instant) AS last_sample_at, source_file IN (SELECT source_file FROM clean) AS is_clean
FROM lines l GROUP BY source_file
