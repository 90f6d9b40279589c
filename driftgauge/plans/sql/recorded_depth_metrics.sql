WITH pairs AS (
    SELECT unnest(['all', 'slot', 'site']) AS scope, unnest(['all', slot::VARCHAR, site_key]) AS scope_key,
           true_snow_depth_cm AS actual, recorded_cm - true_snow_depth_cm AS miss
    FROM site_labels WHERE recorded_cm IS NOT NULL
)
SELECT scope, scope_key, count(*) AS n_pairs, avg(abs(miss)) AS mae_cm, avg(miss) AS bias_cm,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN min(actual) = max(actual) THEN if(bool_and(miss = 0), 1, 0)
            ELSE 1 - sum(miss * miss) / (var_pop(actual) * count(*)) END AS r2
FROM pairs GROUP BY scope, scope_key
