WITH figures AS (
    SELECT site_id, feature, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value,
        min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
        quantile_cont(v, 0.75) AS q75, max(v) AS max_value
    FROM {{monthly_values}}
    WHERE NOT is_text
    GROUP BY ALL
)
SELECT site_id, feature, n_values,
    if(abs(COLUMNS('^(.*_value|q..)$')) < 1e-9, 0, COLUMNS('^(.*_value|q..)$')) AS "\0"
FROM figures
