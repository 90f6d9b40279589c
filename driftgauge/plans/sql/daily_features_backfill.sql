SELECT date_trunc('month', date)::DATE AS month, count(DISTINCT source_file) AS n_files,
       count(DISTINCT (source_file, date)) AS n_file_days, count(*) AS n_rows,
       count(value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM basic_features GROUP BY ALL
