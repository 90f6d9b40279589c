WITH counted AS (
    SELECT *, (SELECT count(*) FROM basic_rows r WHERE r.source_file = v.source_file) AS n_rows,
           (SELECT count(*) FROM basic_days d WHERE d.source_file = v.source_file) AS n_days
    FROM verdicts v WHERE NOT is_auxiliary
)
SELECT source_file, site_id,
       CASE WHEN site_key IS NULL THEN 'no_site_id'
            WHEN site_key NOT IN (SELECT site_key FROM site_labels) THEN 'no_truth'
            WHEN n_columns = 0 OR any_overlong THEN 'unreadable'
            WHEN time_place IS NULL THEN 'missing_timestamp'
            WHEN n_channels = 0 THEN 'no_channels'
            WHEN n_rows = 0 THEN 'no_matching_dates'
            ELSE 'ok' END AS status,
       n_rows AS n_training_rows, if(n_rows > 0, n_days, 0) AS n_scored_days
FROM counted
