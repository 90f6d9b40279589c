WITH written AS (
    SELECT source_file, channel, written_day AS date, avg(temp) AS written_mean
    FROM readings GROUP BY ALL
),
zoned AS (
    SELECT source_file, channel, local_day AS date, avg(temp) AS local_mean FROM readings GROUP BY ALL
)
SELECT channel, count(written_mean - local_mean) AS n_cases,
       count(*) FILTER (local_mean IS NULL) AS n_written_only,
       count(*) FILTER (written_mean IS NULL) AS n_local_only,
       avg(abs(written_mean - local_mean)) AS mean_abs_difference,
       max(abs(written_mean - local_mean)) AS max_abs_difference
FROM written FULL JOIN zoned USING (source_file, channel, date) GROUP BY channel
