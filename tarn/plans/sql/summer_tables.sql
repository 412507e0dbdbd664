SELECT site_id, season, year(period_end)::INT AS obs_year,
    tp_lake AS tp, if(season = 'aut', tp_lake_lag1, NULL) AS tp_lag1, tp_lake_prevsummer AS tp_prev,
    chla_lake AS chla, if(season = 'aut', chla_lake_lag1, NULL) AS chla_lag1,
    chla_lake_prevsummer AS chla_prev,
    colour_lake AS colour, if(season = 'aut', colour_lake_lag1, NULL) AS colour_lag1,
    colour_lake_prevsummer AS colour_prev,
    cyano, if(season = 'aut', cyano_lag1, NULL) AS cyano_lag1, cyano_prevsummer AS cyano_prev,
    pptn AS rain, pptn_lag1 AS rain_lag1, air_temp, rain_day_wintersum AS rain_days_winter,
    wind_under_q40 AS calm_days, wind_over_q60 AS windy_days
FROM {{seasonal_matrix}}
WHERE season IN ('summ', 'aut')
