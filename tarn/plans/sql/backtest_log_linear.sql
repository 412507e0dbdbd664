WITH folds AS {{fold_rows}},
lines AS (
    SELECT site_id, cutoff, regr_intercept(ln(y), air_temp) AS a, regr_slope(ln(y), air_temp) AS b
    FROM folds
    WHERE is_training AND y > 0 AND air_temp IS NOT NULL
    GROUP BY site_id, cutoff
    HAVING count(*) >= 3 AND count(DISTINCT round(air_temp, 9)) > 1
)
SELECT site_id, cutoff, ds, (ds - cutoff)::INT AS horizon_days, y, exp(a + b * air_temp) AS yhat
FROM folds LEFT JOIN lines USING (site_id, cutoff)
WHERE NOT is_training
