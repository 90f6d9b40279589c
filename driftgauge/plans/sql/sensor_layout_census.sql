WITH layouts AS (
    SELECT source_file, string_agg(channel, '|' ORDER BY channel) AS layout,
           count(*)::INTEGER AS n_channels
    FROM all_channels GROUP BY source_file
)
SELECT layout, n_channels, count(*) AS n_files, count(DISTINCT site_key) AS n_sites,
       count(DISTINCT header_text) AS n_headers, coalesce(sum(n), 0)::BIGINT AS n_samples
FROM files JOIN layouts USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n FROM samples GROUP BY ALL) USING (source_file)
GROUP BY ALL
