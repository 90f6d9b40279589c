SELECT site_key, channel, height_m, instant, temp, source_file
FROM readings WHERE site_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_key, channel ORDER BY instant DESC, source_file DESC, line_no DESC
) = 1
