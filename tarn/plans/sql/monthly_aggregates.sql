WITH months AS (
    SELECT site_id, last_day(obs_date) AS period_end,
        coalesce(sum(COLUMNS('^(pptn|pet)$')), 0) AS "\0",
        coalesce(sum(COLUMNS('^(rain_day|pptn_intense|wind_.*_q..)$')), 0)::BIGINT AS "\0",
        avg(COLUMNS('^(air_temp|wind_speed|q|rel_res_time)$')) AS "\0",
        avg(COLUMNS('^(tp_catch|.*_lake|pti|biovolume|cyano)$')) AS "\0"
    FROM {{calendar_days}}
    GROUP BY site_id, period_end
),
upstream AS (
    SELECT s.site_id, period_end, tp_lake AS tp_up, chla_lake AS chla_up, colour_lake AS colour_up
    FROM stations s JOIN months m ON m.site_id = s.upstream_site_id
)
SELECT * FROM months LEFT JOIN upstream USING (site_id, period_end), LATERAL {{status_classes}}
