WITH usable AS (FROM {{forecast_monthly_series}} WHERE y > 0 AND air_temp IS NOT NULL),
lines AS (
    SELECT site_id, count(*) AS n_rows, regr_intercept(ln(y), air_temp) AS intercept,
        regr_slope(ln(y), air_temp) AS slope
    FROM usable
    GROUP BY site_id
    HAVING n_rows >= 3 AND count(DISTINCT round(air_temp, 9)) > 1
),
residuals AS (SELECT *, ln(y) - intercept - slope * air_temp AS e FROM usable JOIN lines USING (site_id))
SELECT *, sqrt(sum(e * e) OVER (PARTITION BY site_id) / (n_rows - 2)) AS raw_sigma,
    if(raw_sigma < 1e-9, 0, raw_sigma) AS sigma
FROM residuals
