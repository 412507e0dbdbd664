SELECT target, site_id, feature, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_missing,
    100 * n_missing / n_rows AS missing_pct, avg(v) AS mean_value
FROM {{monthly_target_values}}
WHERE target NOT LIKE 'wind%'
GROUP BY target, site_id, feature
