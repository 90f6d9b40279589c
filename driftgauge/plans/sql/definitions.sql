-- The vocabulary of the landing tables: files, cells, samples, readings, labels and features.
WITH all_files AS (
    SELECT substr(file_path, 13) AS source_file, header_text, false AS is_auxiliary,
           nullif(regexp_extract(source_file, '[0-9]+'), '') AS site_key,
           try_cast(site_key AS BIGINT) AS site_id, file_id
    FROM sensor_files
    WHERE regexp_full_match(file_path, 'sensor_csvs/[^./][^/]*\.csv')
    UNION ALL
    SELECT '2024_reference', (SELECT line_text FROM aux_lines ORDER BY line_no LIMIT 1), true,
           NULL, 9999, NULL
),
files AS (SELECT * FROM all_files WHERE NOT is_auxiliary),

-- Non-blank lines. A header is a line without a number.
texts AS (
    SELECT * FROM (
        SELECT source_file, line_no, line_text, epoch_us(received_at) AS received_us
        FROM sensor_lines JOIN files USING (file_id)
        UNION ALL
        SELECT '2024_reference', line_no, line_text, NULL
        FROM aux_lines WHERE line_no > (SELECT min(line_no) FROM aux_lines)
        UNION ALL
        SELECT source_file, NULL, header_text, NULL FROM all_files
    ) WHERE trim(line_text, ' ' || chr(9)) <> ''
),
split AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS parts
    FROM texts
),
cells AS (
    SELECT source_file, line_no, place,
           CASE WHEN part LIKE '"%'
                THEN replace(regexp_extract(part, '^"((?:[^"]|"")*)', 1), '""', '"')
                     || regexp_replace(part, '^"(?:[^"]|"")*"?', '')
                ELSE part END AS unquoted,
           trim(unquoted, ' ' || chr(9)) AS text
    FROM (SELECT source_file, line_no, unnest(parts) AS part,
                 generate_subscripts(parts, 1) - 1 AS place FROM split)
),
sheet_rows AS (
    SELECT *, nullif(regexp_replace(c2, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g'), '') AS site_key,
           CASE WHEN site_key IS NOT NULL THEN min(row_no) OVER (PARTITION BY site_key) END
               AS first_row_no
    FROM depth_sheet
),
sheet_texts AS (
    SELECT row_no, site_key, first_row_no, unnest([1, 2, 3, 4, 5, 6, 7]) AS slot,
           trim(unnest([c4, c6, c8, c10, c12, c14, c16]), ' ' || chr(9)) AS actual_text,
           trim(unnest([c5, c7, c9, c11, c13, c15, c17]), ' ' || chr(9)) AS recorded_text
    FROM sheet_rows
),
header_names AS (
    SELECT source_file, unquoted AS name, min(place) AS place,
           regexp_extract(unquoted, '[^\s\v\pZ\x85]+') AS first_word
    FROM cells WHERE line_no IS NULL GROUP BY source_file, unquoted
),

-- What each distinct piece of text means. Text that is missing has no row in `present`.
present AS (
    SELECT text FROM (
        SELECT text FROM cells UNION SELECT first_word FROM header_names
        UNION SELECT actual_text FROM sheet_texts UNION SELECT recorded_text FROM sheet_texts
    )
    WHERE text NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None',
                       '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
),
numbers AS (
    SELECT text, try_cast(text AS DOUBLE) AS number FROM present
    WHERE regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(number)
),
time_fields AS (
    SELECT text, unnest(regexp_extract(text,
        '^(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zone_h', 'zone_mi']))
    FROM present
    UNION ALL BY NAME
    SELECT text, unnest(regexp_extract(text,
        '^(\d\d?)/(\d\d?)/(\d{4}|\d\d)(?: (\d\d?):(\d\d)(?::(\d\d))?)?$',
        ['mo', 'd', 'y', 'h', 'mi', 's']))
    FROM present
),
time_parts AS (
    SELECT text, try_cast(lpad(y, 4, '20') || '-' || mo || '-' || d AS DATE) AS written_day,
           concat('0', h)::BIGINT AS hh, concat('0', mi)::BIGINT AS mm, concat('0', s)::BIGINT AS ss,
           rpad(coalesce(fraction, ''), 6, '0')::BIGINT AS micros,
           if(sign = '-', -1, 1) * (concat('0', zone_h)::BIGINT * 60 + concat('0', zone_mi)::BIGINT)
               AS zone_minutes
    FROM time_fields WHERE y <> ''
),
times AS (
    SELECT text, written_day,
           written_day + to_microseconds(((hh * 60 + mm - zone_minutes) * 60 + ss) * 1000000 + micros)
               AS instant,
           timezone('America/Anchorage', timezone('UTC', instant)) AS local_clock,
           local_clock::DATE AS local_day
    FROM time_parts
    WHERE year(written_day) BETWEEN 1970 AND 2099
      AND hh < 24 AND mm < 60 AND ss < 60 AND abs(zone_minutes) <= 18 * 60
),

all_channels AS (
    SELECT source_file, name AS channel, place, number AS height_m,
           CASE WHEN number IS NOT NULL THEN row_number() OVER ground_up END AS height_rank,
           CASE WHEN number IS NOT NULL THEN lead(name) OVER ground_up END AS upper_channel
    FROM header_names LEFT JOIN numbers ON text = first_word
    WHERE ends_with(name, ' m')
    WINDOW ground_up AS (PARTITION BY source_file, number IS NULL ORDER BY number, place)
),
headers AS (
    SELECT f.*, coalesce(len(s.parts), 0) AS n_columns, t.place AS time_place,
           (SELECT count(*) FROM all_channels c WHERE c.source_file = f.source_file) AS n_channels,
           (SELECT count(height_m) FROM all_channels c WHERE c.source_file = f.source_file) AS n_heights
    FROM all_files f
    LEFT JOIN split s ON s.source_file = f.source_file AND s.line_no IS NULL
    LEFT JOIN header_names t ON t.source_file = f.source_file AND t.name = 'timestamp'
),
line_cells AS (
    SELECT source_file, line_no, list(text ORDER BY place) AS cell_texts
    FROM cells WHERE line_no IS NOT NULL GROUP BY ALL
),
all_lines AS (
    SELECT l.*, written_day, instant, local_clock, local_day,
           p.text IS NOT NULL AND instant IS NULL AS is_bad_time
    FROM (
        SELECT source_file, site_key, site_id, is_auxiliary, line_no, line_text, received_us, cell_texts,
               cell_texts[time_place + 1] AS time_text, len(cell_texts) > n_columns AS is_overlong
        FROM texts JOIN line_cells USING (source_file, line_no) JOIN headers USING (source_file)
        WHERE n_columns > 0
    ) l
    LEFT JOIN present p ON p.text = time_text
    LEFT JOIN times t ON t.text = time_text
),
all_channel_cells AS (
    SELECT c.*, number AS temp, p.text IS NOT NULL AND number IS NULL AS is_bad_cell
    FROM (
        SELECT l.* EXCLUDE (line_text, cell_texts), channel, height_m, height_rank, upper_channel,
               cell_texts[place + 1] AS cell_text
        FROM all_lines l JOIN all_channels USING (source_file)
    ) c
    LEFT JOIN present p ON p.text = cell_text
    LEFT JOIN numbers n ON n.text = cell_text
),
all_gradients AS (
    SELECT lo.*, up.temp - lo.temp AS gradient, (lo.height_m + up.height_m) / 2 AS mid_height_m
    FROM all_channel_cells lo JOIN all_channel_cells up
      ON up.source_file = lo.source_file AND up.line_no = lo.line_no AND up.channel = lo.upper_channel
    WHERE lo.instant IS NOT NULL
),
lines AS (SELECT * FROM all_lines WHERE NOT is_auxiliary),
samples AS (SELECT * FROM lines WHERE instant IS NOT NULL),
channel_cells AS (SELECT * FROM all_channel_cells WHERE NOT is_auxiliary),
readings AS (SELECT * FROM channel_cells WHERE instant IS NOT NULL AND temp IS NOT NULL),
verdicts AS (
    SELECT *,
           source_file IN (SELECT source_file FROM all_lines WHERE is_overlong) AS any_overlong,
           source_file IN (SELECT source_file FROM all_lines WHERE is_bad_time) AS any_bad_time,
           source_file IN (SELECT source_file FROM all_channel_cells WHERE is_bad_cell) AS any_bad_cell,
           time_place IS NOT NULL AND n_channels > 0 AS header_ok
    FROM headers
),
readable AS (SELECT * FROM verdicts WHERE header_ok AND NOT any_overlong),
clean AS (SELECT * FROM readable WHERE NOT any_bad_time AND NOT any_bad_cell AND n_heights = n_channels),

slots AS (
    SELECT slot::INTEGER AS slot, written_day AS date
    FROM range(1, 8) r(slot)
    LEFT JOIN (FROM sheet_texts WHERE row_no = (SELECT min(row_no) FROM depth_sheet)) USING (slot)
    LEFT JOIN times ON text = actual_text
),
sheet_cells AS (
    SELECT s.*, date, a.number AS true_snow_depth_cm, r.number AS recorded_cm
    FROM sheet_texts s JOIN slots USING (slot)
    LEFT JOIN numbers a ON a.text = actual_text
    LEFT JOIN numbers r ON r.text = recorded_text
),
site_labels AS (
    SELECT site_key, slot, date, true_snow_depth_cm, recorded_cm FROM sheet_cells
    WHERE row_no = first_row_no AND date IS NOT NULL AND true_snow_depth_cm IS NOT NULL
),

basic_days AS (
    SELECT DISTINCT site_id, site_key, source_file, written_day AS date
    FROM samples SEMI JOIN readable USING (source_file)
),
extended_days AS (
    SELECT DISTINCT site_id, site_key, source_file, is_auxiliary, local_day AS date
    FROM all_lines SEMI JOIN clean USING (source_file) WHERE instant IS NOT NULL
),
basic_features AS (
    SELECT site_id, source_file, written_day AS date,
           channel || unnest(['_mean', '_min', '_max']) AS feature,
           unnest([avg(temp), min(temp), max(temp)]) AS value
    FROM channel_cells SEMI JOIN readable USING (source_file)
    ANTI JOIN (FROM channel_cells WHERE is_bad_cell) USING (source_file, channel)
    WHERE instant IS NOT NULL GROUP BY site_id, source_file, written_day, channel
),
extended_features AS (
    SELECT site_id, source_file, is_auxiliary, local_day AS date,
           channel || unnest(['_mean', '_min', '_max', '_var']) AS feature,
           unnest([avg(temp), min(temp), max(temp), var_samp(temp)]) AS value
    FROM all_channel_cells SEMI JOIN clean USING (source_file)
    WHERE instant IS NOT NULL GROUP BY site_id, source_file, is_auxiliary, local_day, channel
    UNION ALL
    SELECT site_id, source_file, is_auxiliary, local_day,
           'grad_' || channel || '_to_' || upper_channel, avg(gradient)
    FROM all_gradients SEMI JOIN clean USING (source_file) GROUP BY ALL
),
basic_rows AS (
    SELECT site_id, source_file, slot, date, true_snow_depth_cm
    FROM basic_days JOIN site_labels USING (site_key, date)
),
extended_rows AS (
    SELECT site_id, source_file, slot, date, is_auxiliary, true_snow_depth_cm
    FROM extended_days JOIN site_labels USING (site_key, date)
    UNION ALL
    SELECT site_id, source_file, 0, date, true, depth_in * 2.54::DOUBLE
    FROM extended_days JOIN aux_depths ON obs_date = date WHERE is_auxiliary
),
extended_vocabulary AS (
    SELECT list(DISTINCT feature) AS names
    FROM extended_features SEMI JOIN extended_rows USING (source_file)
),
extended_training AS (
    SELECT r.*, value
    FROM (SELECT *, unnest((FROM extended_vocabulary)) AS feature FROM extended_rows) r
    LEFT JOIN extended_features USING (source_file, date, feature)
),
kept_features AS (
    SELECT feature, median(value) AS median_value, min(value) AS train_min, max(value) AS train_max
    FROM extended_training GROUP BY feature HAVING count(value) > 0
),
scored_days AS (
    SELECT * FROM extended_days SEMI JOIN extended_rows USING (source_file) WHERE NOT is_auxiliary
)
