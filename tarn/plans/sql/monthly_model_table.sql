WITH matrix AS (FROM {{monthly_target_values}} WHERE target = 'tp_lake'),
labels AS (
    SELECT site_id, period_end, target_value, unnest(['month', 'season']) AS kind,
        unnest([
            strftime(period_end, '%m'),
            ['wint', 'spr', 'summ', 'aut'][month(period_end) % 12 // 3 + 1]
        ]) AS label
    FROM matrix
    WHERE feature = target
),
levels AS (
    SELECT DISTINCT site_id, kind, label AS level
    FROM labels
    QUALIFY label > min(label) OVER (PARTITION BY site_id, kind)
),
encoded AS (
    SELECT site_id, period_end, target_value, feature, v
    FROM matrix
    WHERE feature NOT IN ('tp_lake', 'month_no', 'season')
    UNION ALL
    SELECT site_id, period_end, target_value, kind || '_' || ltrim(level, '0'), (label = level)::INT
    FROM labels JOIN levels USING (site_id, kind)
),
filled AS (
    SELECT site_id, period_end, feature, target_value,
        coalesce(v, median(v) OVER (PARTITION BY site_id, feature, month(period_end))) AS x
    FROM encoded
    QUALIFY count(v) OVER (PARTITION BY site_id, feature) > 0
),
sparsest AS (
    SELECT site_id, feature
    FROM filled
    WHERE x IS NULL
    GROUP BY site_id, feature
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, feature) = 1
),
complete AS (
    SELECT * FROM filled ANTI JOIN sparsest USING (site_id, feature)
    QUALIFY bool_and(x IS NOT NULL) OVER (PARTITION BY site_id, period_end)
),
scaled AS (
    SELECT *, if(round(min(x) OVER series, 9) = round(max(x) OVER series, 9), 0,
        (x - avg(x) OVER series) / stddev_pop(x) OVER series) AS z
    FROM complete
    WINDOW series AS (PARTITION BY site_id, feature)
)
SELECT site_id, period_end, feature, target_value, if(abs(x) < 1e-9, 0, x) AS filled_value,
    if(abs(z) < 1e-9, 0, z) AS z_value
FROM scaled
