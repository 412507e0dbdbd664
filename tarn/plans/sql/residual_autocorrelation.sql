WITH residuals AS (
    SELECT site_id, n_rows, e - avg(e) OVER (PARTITION BY site_id) AS c,
        row_number() OVER (PARTITION BY site_id ORDER BY ds) AS i
    FROM {{log_linear_residuals}}
    WHERE sigma > 0
),
lags AS (
    SELECT site_id, n_rows, (a.i - b.i)::INT AS lag_no, sum(a.c * b.c) AS products
    FROM residuals a JOIN residuals b USING (site_id, n_rows)
    WHERE a.i - b.i BETWEEN 0 AND ceil(10 * log10(n_rows))
    GROUP BY ALL
),
correlations AS (
    SELECT *, products / first(products) OVER (PARTITION BY site_id ORDER BY lag_no) AS acf FROM lags
)
SELECT site_id, lag_no, acf, if(lag_no = 0, 0, 1.959964 * sqrt((1 + 2 * (
    SELECT coalesce(sum(s.acf * s.acf), 0) FROM correlations s
    WHERE s.site_id = k.site_id AND s.lag_no BETWEEN 1 AND k.lag_no - 1
)) / n_rows)) AS band
FROM correlations k
