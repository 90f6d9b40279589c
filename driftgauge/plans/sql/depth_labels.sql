SELECT site_key,
       CASE WHEN regexp_full_match(site_key, '[0-9]+') THEN try_cast(site_key AS BIGINT) END AS site_id,
       slot, date, true_snow_depth_cm
FROM site_labels
