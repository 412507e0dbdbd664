SELECT site_id, var_name, v
FROM {{daily_weather}} UNPIVOT (v FOR var_name IN (pptn, wind_speed))
WHERE obs_date >= DATE '1980-01-01'
