WITH disputed AS (FROM site_labels WHERE abs(true_snow_depth_cm - recorded_cm) > 50),
undisputed AS (FROM site_labels ANTI JOIN disputed USING (site_key, slot)),
compared AS (
    SELECT d.*, list_avg([
        arg_max(u.true_snow_depth_cm, (u.date, u.slot)) FILTER ((u.date, u.slot) < (d.date, d.slot)),
        arg_min(u.true_snow_depth_cm, (u.date, u.slot)) FILTER ((u.date, u.slot) > (d.date, d.slot))
    ]) AS nearby_cm
    FROM disputed d LEFT JOIN undisputed u USING (site_key) GROUP BY ALL
),
judged AS (
    SELECT *, CASE sign(abs(true_snow_depth_cm - nearby_cm) - abs(recorded_cm - nearby_cm))
                  WHEN 1 THEN 'label' WHEN -1 THEN 'monitor' ELSE 'unknown' END AS suspect,
           true_snow_depth_cm - round(true_snow_depth_cm - recorded_cm, -2) AS corrected
    FROM compared
)
SELECT * EXCLUDE (corrected),
       CASE WHEN suspect = 'label' AND abs(corrected - recorded_cm) <= 20 AND corrected >= 0 THEN corrected END
           AS suggested_cm
FROM judged
