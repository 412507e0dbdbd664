WITH seasons AS (SELECT *, year(period_end)::INT AS obs_year FROM {{seasonal_matrix}})
SELECT site_id, obs_year,
    e.tp_lake AS tp_es, l.tp_lake AS tp_ls, e.tp_lake_prevsummer AS tp_prev,
    e.chla_lake AS chla_es, l.chla_lake AS chla_ls, e.chla_lake_prevsummer AS chla_prev,
    e.colour_lake AS colour_es, l.colour_lake AS colour_ls, e.colour_lake_prevsummer AS colour_prev,
    e.cyano AS cyano_es, l.cyano AS cyano_ls, e.cyano_prevsummer AS cyano_prev,
    e.pptn AS rain_es, e.rain_day_wintersum::DOUBLE AS rain_days_winter, l.air_temp AS temp_ls,
    l.wind_over_q60::DOUBLE AS windy_days_ls, l.wind_under_q40::DOUBLE AS calm_days_ls
FROM (FROM seasons WHERE season = 'summ') e
FULL JOIN (FROM seasons WHERE season = 'aut') l USING (site_id, obs_year)
