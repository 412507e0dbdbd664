WITH offered AS (
    SELECT site_id, obs_date, var_name, avg(v) AS reading
    FROM lake_samples UNPIVOT (v FOR var_name IN (colour, chla, tp, ss_min, ss, toc, tdp))
    WHERE provider <> 'waterworks' AND NOT isnan(v)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT site_id, obs_date, replace(lower(var_name), '-', '') AS var_name, reading, file_id,
        line_no, received_at
    FROM {{ingest_observation_csv}} r JOIN inbox_files USING (file_id, site_id)
    WHERE r.var_name IN ('colour', 'chl-a', 'TP', 'SS_min', 'SS', 'TOC', 'TDP')
)
SELECT site_id, obs_date, var_name, reading, file_id
FROM offered
QUALIFY row_number() OVER (
    PARTITION BY site_id, obs_date, var_name
    ORDER BY received_at DESC NULLS LAST, file_id DESC, line_no DESC
) = 1
