WITH training AS (
    SELECT 'basic' AS preset, source_file, site_id, false AS is_auxiliary FROM basic_rows
    UNION ALL
    SELECT 'extended', source_file, site_id, is_auxiliary FROM extended_rows
),
scored AS (
    SELECT 'basic' AS preset, count(*) AS n_scored_days
    FROM basic_days SEMI JOIN basic_rows USING (source_file)
    UNION ALL
    SELECT 'extended', count(*) FROM scored_days
)
SELECT preset, count(source_file) AS n_training_rows, count(*) FILTER (is_auxiliary) AS n_auxiliary_rows,
       count(DISTINCT source_file) FILTER (NOT is_auxiliary) AS n_files,
       count(DISTINCT site_id) FILTER (NOT is_auxiliary) AS n_sites, n_scored_days,
       n_files >= 1 AS can_fit, n_files >= 1 AND n_training_rows >= 5 AS can_validate
FROM scored LEFT JOIN training USING (preset) GROUP BY preset, n_scored_days
