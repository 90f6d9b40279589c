WITH features AS (
    SELECT source_file, date, feature, value FROM basic_features
    UNION ALL
    SELECT source_file, date, 'site_id', site_id FROM basic_days
),
vocabulary AS (SELECT list(DISTINCT feature) FROM features SEMI JOIN basic_rows USING (source_file))
SELECT r.*, value
FROM (SELECT *, unnest((FROM vocabulary)) AS feature FROM basic_rows) r
LEFT JOIN features USING (source_file, date, feature)
