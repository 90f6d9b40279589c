WITH in_line_order AS (
    SELECT source_file, line_no, instant, lag(instant) OVER by_line AS instant_before
    FROM samples WINDOW by_line AS (PARTITION BY source_file ORDER BY line_no)
    QUALIFY instant < first(instant) OVER by_line - INTERVAL 30 DAYS
)
SELECT *, (epoch_us(instant_before) - epoch_us(instant)) / 864e8 AS days_back
FROM in_line_order WHERE instant < instant_before - INTERVAL 30 DAYS
