SELECT d.site_id, source_file, date,
       coalesce(list(coalesce(value, median_value) ORDER BY feature) FILTER (feature IS NOT NULL), [])
           AS features,
       (count(feature) - count(value))::INTEGER AS n_filled
FROM scored_days d
LEFT JOIN (SELECT source_file, date, unnest((SELECT list(feature) FROM kept_features)) AS feature
           FROM scored_days) USING (source_file, date)
LEFT JOIN kept_features USING (feature)
LEFT JOIN extended_features USING (source_file, date, feature)
GROUP BY d.site_id, source_file, date
