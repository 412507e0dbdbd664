WITH sums AS (
    SELECT site_id, n_rows, intercept, slope, min(sigma) AS sigma, sum(e * e) AS sse,
        regr_sxx(ln(y), air_temp) AS sxx, regr_syy(ln(y), air_temp) AS syy,
        avg(air_temp * air_temp) AS mean_square
    FROM {{log_linear_residuals}}
    GROUP BY site_id, n_rows, intercept, slope
)
SELECT site_id, n_rows, intercept, slope, sigma * sqrt(mean_square / sxx) AS se_intercept,
    sigma / sqrt(sxx) AS se_slope, intercept / nullif(se_intercept, 0) AS t_intercept,
    slope / nullif(se_slope, 0) AS t_slope, t_slope * t_slope AS f_stat,
    1 - sse / nullif(syy, 0) AS r2, sigma
FROM sums
