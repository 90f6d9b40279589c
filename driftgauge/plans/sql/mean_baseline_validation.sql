WITH held_out AS (
    SELECT * EXCLUDE (is_auxiliary),
           avg(true_snow_depth_cm) OVER (
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS cv_predicted_cm
    FROM extended_rows QUALIFY count(*) OVER () >= 5
)
SELECT *, avg(abs(cv_predicted_cm - true_snow_depth_cm)) OVER () AS mae_cm,
       CASE WHEN min(true_snow_depth_cm) OVER () = max(true_snow_depth_cm) OVER () THEN 1
            ELSE 1 - avg(pow(cv_predicted_cm - true_snow_depth_cm, 2)) OVER ()
                     / var_pop(true_snow_depth_cm) OVER () END AS r2
FROM held_out
