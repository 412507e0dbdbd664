WITH errors AS (
    SELECT site_id, horizon_days, y, abs(yhat - y) AS e,
        greatest(1, count(*) OVER (PARTITION BY site_id) // 10) AS w,
        count(*) OVER (PARTITION BY site_id, horizon_days) AS n_rows,
        count(*) OVER (PARTITION BY site_id ORDER BY horizon_days) AS n_up_to
    FROM {{backtest_log_linear}}
    WHERE y > 0 AND yhat IS NOT NULL
),
weighted AS (
    SELECT h.site_id, h.horizon_days, h.n_rows, r.e, r.y,
        least(1, greatest(0, h.w - (h.n_up_to - r.n_up_to)) / r.n_rows) / h.w AS share
    FROM (SELECT DISTINCT site_id, horizon_days, n_rows, n_up_to, w FROM errors WHERE n_up_to >= w) h
    JOIN errors r ON r.site_id = h.site_id AND r.horizon_days <= h.horizon_days
)
SELECT site_id, horizon_days, n_rows, sum(share * e * e) AS mse, sqrt(mse) AS rmse,
    sum(share * e) AS mae, sum(share * e / y) AS mape_frac
FROM weighted
GROUP BY site_id, horizon_days, n_rows
