SELECT site_id, var_name, status, count(*) AS n_months,
    count(*) / sum(count(*)) OVER (PARTITION BY site_id, var_name) AS class_frac
FROM {{monthly_statuses}}
WHERE status IS NOT NULL
GROUP BY site_id, var_name, status
