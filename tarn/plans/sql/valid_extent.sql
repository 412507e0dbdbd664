SELECT site_id, provider, var_name,
    min(obs_date) FILTER (NOT isnan(reading)) AS first_date,
    max(obs_date) FILTER (NOT isnan(reading)) AS last_date,
    count(DISTINCT obs_date) FILTER (NOT isnan(reading)) AS n_days
FROM lake_samples
UNPIVOT INCLUDE NULLS (reading FOR var_name IN (colour, chla, tp, ss_min, ss, toc, tdp))
GROUP BY ALL
