SELECT source_file, channel, line_no, instant, temp,
       lag(temp) OVER in_time AS temp_before, lead(temp) OVER in_time AS temp_after
FROM readings WINDOW in_time AS (PARTITION BY source_file, channel ORDER BY instant, line_no)
QUALIFY (temp - temp_before > 20 AND temp - temp_after > 20)
     OR (temp_before - temp > 20 AND temp_after - temp > 20)
