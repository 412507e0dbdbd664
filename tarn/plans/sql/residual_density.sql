WITH residuals AS (FROM {{log_linear_residuals}} WHERE sigma > 0),
ranges AS (
    SELECT site_id, stddev_samp(e) * pow(count(*), -0.2) AS h, min(e) - 3 * h AS lo, max(e) + 3 * h AS hi
    FROM residuals
    GROUP BY site_id
),
points AS (SELECT site_id, h, p::INT AS point_no, lo + p * (hi - lo) / 99 AS x FROM ranges, range(100) t(p))
SELECT site_id, point_no, x, avg(exp(-pow((x - e) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
    h AS bandwidth
FROM points JOIN residuals USING (site_id)
GROUP BY site_id, point_no, x, h
