SELECT source_file, line_no, instant, channel AS lower_channel, upper_channel, gradient
FROM all_gradients SEMI JOIN clean USING (source_file) WHERE NOT is_auxiliary
