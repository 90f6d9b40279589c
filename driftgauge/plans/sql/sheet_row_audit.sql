WITH compared AS (
    SELECT own.row_no, count(*) AS n_numbers,
           count(*) FILTER (own.true_snow_depth_cm <> l.true_snow_depth_cm) AS n_different,
           count(*) FILTER (l.true_snow_depth_cm IS NULL) AS n_unmatched
    FROM sheet_cells own LEFT JOIN site_labels l USING (site_key, slot)
    WHERE own.date IS NOT NULL AND own.true_snow_depth_cm IS NOT NULL AND own.site_key IS NOT NULL
    GROUP BY ALL
)
SELECT row_no, site_key, first_row_no,
       CASE WHEN site_key IS NULL THEN 'no_key'
            WHEN row_no <> first_row_no THEN 'repeated_key'
            WHEN n_numbers IS NULL THEN 'no_labels'
            ELSE 'ok' END AS status,
       if(status = 'ok', n_numbers, 0)::INTEGER AS n_labels,
       coalesce(n_different, 0)::INTEGER AS n_conflicts, coalesce(n_unmatched, 0)::INTEGER AS n_lost
FROM sheet_rows LEFT JOIN compared USING (row_no)
