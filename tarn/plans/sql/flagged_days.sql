-- The daily measurements with every flag that the monthly or the seasonal matrix uses.
WITH days AS (
    SELECT site_id, obs_date, pptn, air_temp, wind_speed, pet, q, tp_catch, colour AS colour_lake,
        chla AS chla_lake, tp AS tp_lake, pti, biovolume, cyano
    FROM {{daily_weather}}
    LEFT JOIN {{daily_discharge}} USING (site_id, obs_date)
    LEFT JOIN {{daily_river_phosphorus}} USING (site_id, obs_date)
    LEFT JOIN {{clean_lake_series}} USING (site_id, obs_date)
    WHERE obs_date >= DATE '1980-01-01'
),
deciles AS (
    SELECT site_id, quantile_cont(wind_speed, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS d
    FROM days
    GROUP BY site_id
)
SELECT days.*,
    if(round(pptn, 9) > 0, 1, 0) AS rain_day,
    if(round(pptn, 9) > 8.2, 1, 0) AS pptn_intense,
    if(round(air_temp, 9) < 0, 1, 0) AS temp_subzero,
    if(round(wind_speed, 9) < round(d[1], 9), 1, 0) AS wind_under_q10,
    if(round(wind_speed, 9) < round(d[2], 9), 1, 0) AS wind_under_q20,
    if(round(wind_speed, 9) < round(d[3], 9), 1, 0) AS wind_under_q30,
    if(round(wind_speed, 9) < round(d[4], 9), 1, 0) AS wind_under_q40,
    if(round(wind_speed, 9) < round(d[5], 9), 1, 0) AS wind_under_q50,
    if(round(wind_speed, 9) > round(d[5], 9), 1, 0) AS wind_over_q50,
    if(round(wind_speed, 9) > round(d[6], 9), 1, 0) AS wind_over_q60,
    if(round(wind_speed, 9) > round(d[7], 9), 1, 0) AS wind_over_q70,
    if(round(wind_speed, 9) > round(d[8], 9), 1, 0) AS wind_over_q80,
    if(round(wind_speed, 9) > round(d[9], 9), 1, 0) AS wind_over_q90
FROM days JOIN deciles USING (site_id)
