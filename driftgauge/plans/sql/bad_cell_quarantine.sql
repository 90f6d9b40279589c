SELECT source_file, line_no, channel AS column_name, 'bad_cell' AS fault, cell_text AS raw_text
FROM channel_cells WHERE is_bad_cell
UNION ALL
SELECT source_file, line_no, 'timestamp', 'bad_time', time_text FROM lines WHERE is_bad_time
UNION ALL
SELECT source_file, line_no, '*', 'overlong_line', line_text FROM lines WHERE is_overlong
