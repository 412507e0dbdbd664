WITH days AS {{rain_and_wind_values}},
thresholds AS (
    SELECT site_id, var_name, unnest(range(10, 100, 10))::INT AS pct,
        unnest(quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS threshold
    FROM days
    GROUP BY site_id, var_name
)
SELECT site_id, var_name, pct, threshold, count(*) AS n_days,
    count(*) FILTER (round(v, 9) < round(threshold, 9)) AS n_below,
    count(*) FILTER (round(v, 9) > round(threshold, 9)) AS n_above
FROM days JOIN thresholds USING (site_id, var_name)
WHERE var_name = 'wind_speed' OR pct = 90
GROUP BY ALL
