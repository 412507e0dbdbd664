WITH days AS (
    SELECT site_id, obs_date, count(*) AS n, avg(nullif(tp, 'NaN')) AS tp, avg(nullif(chla, 'NaN')) AS chla
    FROM (SELECT DISTINCT ON (sample_id) * FROM lake_samples)
    GROUP BY site_id, obs_date
),
months AS (
    SELECT site_id, last_day(obs_date) AS period_end, sum(n)::BIGINT AS n_samples, avg(tp) AS tp_lake,
        avg(chla) AS chla_lake, NULL::DOUBLE AS cyano
    FROM days
    GROUP BY site_id, period_end
)
SELECT site_id, period_end, n_samples, tp_lake AS tp, chla_lake AS chla, status_tp, status_chla
FROM months, LATERAL {{status_classes}}
