SELECT site_id, obs_date, avg(if(rr < 0, 0, nullif(rr, 'NaN'))) AS pptn,
    avg(nullif(tg, 'NaN')) AS air_temp, avg(nullif(wind, 'NaN')) AS wind_speed,
    avg(nullif(pet, 'NaN')) AS pet, max(received_at) AS last_received
FROM weather_daily
GROUP BY site_id, obs_date
