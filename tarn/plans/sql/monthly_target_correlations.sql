SELECT target, site_id, feature, count(v) AS n_pairs,
    CASE WHEN round(min(v), 9) < round(max(v), 9)
        AND round(min(target_value) FILTER (NOT is_missing), 9)
            < round(max(target_value) FILTER (NOT is_missing), 9)
        THEN if(abs(corr(v, target_value)) < 1e-9, 0, corr(v, target_value))
    END AS pearson_r
FROM {{monthly_target_values}}
WHERE NOT is_text AND feature <> target
GROUP BY target, site_id, feature
