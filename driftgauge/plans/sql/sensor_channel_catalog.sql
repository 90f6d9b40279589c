SELECT source_file, channel, place::INTEGER AS header_position, height_m,
       height_rank::INTEGER AS height_rank, upper_channel
FROM all_channels SEMI JOIN files USING (source_file)
