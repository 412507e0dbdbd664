WITH cells AS (
    SELECT site_id, ['wint', 'spr', 'summ', 'aut'][quarter(period_end)] AS season,
        feature AS var_name, v
    FROM {{seasonal_values}}
    WHERE v IS NOT NULL AND feature NOT IN ('biovolume', 'wind_over_q60', 'temp_subzero')
        AND NOT regexp_matches(feature, '_(lag1|wintersum|prevsummer)$')
),
boxes AS (
    SELECT site_id, season, var_name, count(*) AS n_values, quantile_cont(v, 0.25) AS q25,
        quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75
    FROM cells
    GROUP BY ALL
),
fenced AS (
    SELECT *, q25 - 1.5 * (q75 - q25) AS lo, q75 + 1.5 * (q75 - q25) AS hi,
        v BETWEEN lo - 1e-9 * greatest(abs(lo), q75 - q25)
            AND hi + 1e-9 * greatest(abs(hi), q75 - q25) AS inside
    FROM cells JOIN boxes USING (site_id, season, var_name)
)
SELECT site_id, season, var_name, n_values, q25, q50, q75,
    least(q25, min(v) FILTER (inside)) AS whisker_low,
    greatest(q75, max(v) FILTER (inside)) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY site_id, season, var_name, n_values, q25, q50, q75
