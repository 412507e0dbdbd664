WITH ranged AS (
    SELECT *, min(v) OVER series AS lo, max(v) OVER series AS hi
    FROM {{seasonal_values}}
    WHERE v IS NOT NULL AND feature IN ('cyano', 'chla_lake', 'tp_lake', 'colour_lake', 'cyano_lag1',
        'cyano_prevsummer', 'wind_under_q40', 'wind_speed', 'air_temp', 'pet_wintersum')
    WINDOW series AS (PARTITION BY site_id, feature)
),
binned AS (
    SELECT *, if(round(lo, 9) = round(hi, 9), 1,
        least(10, floor(round(10 * (v - lo) / (hi - lo), 9)) + 1))::INT AS bin
    FROM ranged
)
SELECT site_id, a.feature AS var_a, b.feature AS var_b, a.bin AS bin_a, b.bin AS bin_b,
    count(*) AS n_rows
FROM binned a JOIN binned b USING (site_id, period_end)
WHERE a.feature < b.feature
GROUP BY ALL
