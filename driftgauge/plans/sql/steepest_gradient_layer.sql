WITH layers AS (
    SELECT source_file, local_day AS date, channel, upper_channel, height_rank, mid_height_m,
           avg(gradient) AS mean_gradient
    FROM all_gradients SEMI JOIN clean USING (source_file)
    WHERE gradient IS NOT NULL AND NOT is_auxiliary GROUP BY ALL
),
tied AS (
    SELECT *, count(*) OVER that_day AS n FROM layers
    WINDOW that_day AS (PARTITION BY source_file, date)
    QUALIFY abs(mean_gradient) >= max(abs(mean_gradient)) OVER that_day - 1e-9
)
SELECT source_file, date, n::INTEGER AS n_layers, channel AS lower_channel, upper_channel,
       mean_gradient, mid_height_m
FROM tied QUALIFY row_number() OVER (PARTITION BY source_file, date ORDER BY height_rank) = 1
