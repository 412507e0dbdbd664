WITH seasons AS (
    SELECT site_id,
        last_day(date_trunc('quarter', obs_date + INTERVAL 2 MONTH)) AS period_end,
        ['wint', 'spr', 'summ', 'aut'][quarter(obs_date + INTERVAL 2 MONTH)] AS season,
        coalesce(sum(COLUMNS('^(pptn|pet)$')), 0) AS "\0",
        nullif(sum(q) * 86400, 0) AS q,
        coalesce(sum(COLUMNS('^(rain_day|pptn_intense|temp_subzero|wind_.*_q[2468]0)$')), 0)::BIGINT AS "\0",
        avg(COLUMNS('^(air_temp|wind_speed|tp_catch|.*_lake|pti|biovolume|cyano)$')) AS "\0",
        bool_or(month(obs_date) = 11) AS has_november
    FROM {{calendar_days}}
    GROUP BY site_id, period_end, season
),
lagged AS (
    SELECT * EXCLUDE (has_november), year(period_end) AS y,
        lag(COLUMNS(* EXCLUDE (site_id, period_end, season, has_november)))
            OVER (PARTITION BY site_id ORDER BY period_end) AS "\0_lag1"
    FROM seasons
),
winters AS (
    SELECT site_id, year(period_end) AS y, sum(COLUMNS('^(pptn|pet|q)$')) AS "\0_wintersum",
        sum(COLUMNS('^(rain_day|pptn_intense|temp_subzero|wind_.*_q..)$'))::BIGINT AS "\0_wintersum"
    FROM seasons
    WHERE season IN ('wint', 'spr')
    GROUP BY site_id, y
    HAVING bool_or(has_november)
),
summers AS (
    SELECT site_id, year(period_end) + 1 AS y, avg(COLUMNS('^(.*_lake|cyano)$')) AS "\0_prevsummer"
    FROM seasons
    WHERE season IN ('summ', 'aut')
    GROUP BY site_id, y
)
SELECT * EXCLUDE (y)
FROM lagged LEFT JOIN winters USING (site_id, y) LEFT JOIN summers USING (site_id, y)
