WITH quarters AS (
    SELECT site_id, last_day(date_trunc('quarter', obs_date) + INTERVAL 2 MONTH) AS period_end,
        ['spr', 'summ', 'aut', 'wint'][quarter(obs_date)] AS season, coalesce(sum(pptn), 0) AS pptn,
        avg(COLUMNS('^(air_temp|q|rel_res_time|tp_catch|.*_lake|cyano|pti|biovolume)$')) AS "\0"
    FROM {{calendar_days}}
    GROUP BY site_id, period_end, season
)
SELECT *, lead(COLUMNS('^(pptn|air_temp|q|rel_res_time|tp_catch|tp_lake|colour_lake)$'))
    OVER (PARTITION BY site_id ORDER BY period_end) AS "\0_lead"
FROM quarters, LATERAL {{status_classes}}
