WITH counted AS (
    SELECT site_key,
           (SELECT count(*) FROM files WHERE site_key = k.site_key) AS n_files,
           (SELECT count(*) FROM sheet_rows WHERE site_key = k.site_key) AS n_sheet_rows,
           (SELECT count(*) FROM site_labels WHERE site_key = k.site_key) AS n_labels,
           (SELECT count(*) FROM site_labels l
            SEMI JOIN samples s ON s.site_key = l.site_key AND s.local_day = l.date
            WHERE l.site_key = k.site_key) AS n_matched_labels,
           (SELECT min(local_day) FROM samples WHERE site_key = k.site_key) AS first_day,
           (SELECT max(local_day) FROM samples WHERE site_key = k.site_key) AS last_day
    FROM (SELECT site_key FROM files UNION SELECT site_key FROM sheet_rows) k
    WHERE site_key IS NOT NULL
)
SELECT *, CASE WHEN n_files = 0 THEN 'no_files'
               WHEN n_sheet_rows = 0 THEN 'not_in_sheet'
               WHEN n_labels = 0 THEN 'no_labels'
               WHEN n_matched_labels = 0 THEN 'no_overlap'
               ELSE 'matched' END AS status
FROM counted
