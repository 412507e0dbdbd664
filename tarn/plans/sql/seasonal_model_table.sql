WITH cells AS (
    SELECT *, if(month(period_end) = 7, 'summ', 'aut') AS season
    FROM {{seasonal_target_values}}
    WHERE target IN ('chla_lake', 'cyano') AND month(period_end) IN (7, 10)
        AND NOT is_text AND feature <> target
),
filled AS (
    SELECT *, coalesce(v, median(v) OVER series) AS x
    FROM cells
    WHERE NOT (season = 'summ' AND regexp_matches(feature, '(_lake|cyano)_lag1'))
        AND NOT (target = 'chla_lake' AND feature = 'colour_lake_lag1')
    WINDOW series AS (PARTITION BY target, season, site_id, feature)
    QUALIFY x IS NOT NULL
),
scaled AS (
    SELECT *, if(round(min(x) OVER model, 9) = round(max(x) OVER model, 9), 0,
        (x - avg(x) OVER model) / stddev_pop(x) OVER model) AS z
    FROM filled
    WINDOW model AS (PARTITION BY target, season, site_id, feature)
)
SELECT target, season, site_id, period_end, feature, target_value,
    if(abs(x) < 1e-9, 0, x) AS filled_value, if(abs(z) < 1e-9, 0, z) AS z_value
FROM scaled
