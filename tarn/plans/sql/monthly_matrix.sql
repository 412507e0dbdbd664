WITH months AS {{monthly_aggregates}},
amounts AS (
    SELECT site_id, period_end, COLUMNS('^(pptn|pet|rain_day|pptn_intense|wind_.*_q..)$')
    FROM months
),
-- Monthly amounts are never missing, so a trailing sum only needs enough earlier months.
trailing_sums AS (
    SELECT site_id, period_end,
        if(count(*) OVER w2 = 2, sum(COLUMNS('^(?:pptn|pet|rain|wind).*')) OVER w2, NULL) AS "\0_lag2m_sum",
        if(count(*) OVER w3 = 3, sum(COLUMNS('^(?:pptn|pet|rain|wind).*')) OVER w3, NULL) AS "\0_lag3m_sum",
        if(count(*) OVER w4 = 4, sum(COLUMNS('^(?:pptn|pet|rain|wind).*')) OVER w4, NULL) AS "\0_lag4m_sum",
        if(count(*) OVER w5 = 5, sum(COLUMNS('^(?:pptn|pet|rain|wind).*')) OVER w5, NULL) AS "\0_lag5m_sum",
        if(count(*) OVER w6 = 6, sum(COLUMNS('^(?:pptn|pet|rain|wind).*')) OVER w6, NULL) AS "\0_lag6m_sum"
    FROM amounts
    WINDOW w2 AS (PARTITION BY site_id ORDER BY period_end ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING),
        w3 AS (PARTITION BY site_id ORDER BY period_end ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
        w4 AS (PARTITION BY site_id ORDER BY period_end ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
        w5 AS (PARTITION BY site_id ORDER BY period_end ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
        w6 AS (PARTITION BY site_id ORDER BY period_end ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
),
lagged AS (
    SELECT *, year(period_end) AS y,
        lag(COLUMNS(* EXCLUDE (site_id, period_end))) OVER in_order AS "\0_lag1m",
        (lag(COLUMNS('^(tp_catch|air_temp|q|rel_res_time)$'), 1) OVER in_order
            + lag(COLUMNS('^(tp_catch|air_temp|q|rel_res_time)$'), 2) OVER in_order
        ) / 2 AS "\0_lag2m_av",
        (lag(COLUMNS('^(tp_catch|air_temp|q|rel_res_time)$'), 1) OVER in_order
            + lag(COLUMNS('^(tp_catch|air_temp|q|rel_res_time)$'), 2) OVER in_order
            + lag(COLUMNS('^(tp_catch|air_temp|q|rel_res_time)$'), 3) OVER in_order
        ) / 3 AS "\0_lag3m_av"
    FROM months
    WINDOW in_order AS (PARTITION BY site_id ORDER BY period_end)
),
winters AS (
    SELECT site_id, year(period_end + INTERVAL 3 MONTH) AS y,
        sum(COLUMNS('^(?:pptn|pet|rain|wind).*')) AS "\0_wintersum"
    FROM amounts
    WHERE month(period_end) NOT BETWEEN 4 AND 9
    GROUP BY site_id, y
    HAVING bool_or(month(period_end) = 10)
),
summers AS (
    SELECT site_id, year(obs_date) + 1 AS y, avg(tp_lake) AS tp_lake, avg(chla_lake) AS chla_lake,
        avg(cyano) AS cyano
    FROM {{flagged_days}}
    WHERE month(obs_date) BETWEEN 6 AND 8
    GROUP BY site_id, y
),
own_summers AS (
    SELECT site_id, y, COLUMNS(* EXCLUDE (site_id, y)) AS "\0_prevsummer"
    FROM summers, LATERAL {{status_classes}}
),
upstream_summers AS (
    SELECT s.site_id, m.period_end, u.tp_lake AS tp_up_prevsummer, u.chla_lake AS chla_up_prevsummer
    FROM stations s
    JOIN months m ON m.site_id = s.upstream_site_id
    JOIN summers u ON u.site_id = m.site_id AND u.y = year(m.period_end)
),
matrix AS (
    SELECT * EXCLUDE (y), month(period_end)::INT AS month_no,
        ['wint', 'spr', 'summ', 'aut'][month(period_end) % 12 // 3 + 1] AS season,
        (month(period_end) BETWEEN 4 AND 9)::INT AS growing_season
    FROM lagged
    JOIN trailing_sums USING (site_id, period_end)
    LEFT JOIN winters USING (site_id, y)
    LEFT JOIN own_summers USING (site_id, y)
    LEFT JOIN upstream_summers USING (site_id, period_end)
)
SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(rain_day|pptn_intense|wind).*sum$')),
    COLUMNS('^(rain_day|pptn_intense|wind).*sum$')::BIGINT AS "\0"
FROM matrix
