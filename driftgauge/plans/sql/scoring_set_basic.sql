SELECT * FROM (FROM basic_features UNION ALL SELECT site_id, source_file, date, 'site_id', site_id FROM basic_days)
SEMI JOIN basic_rows USING (source_file)
