SELECT site_id, last_day(obs_date) AS period_end, count(*) AS n_days,
    coalesce(sum(d.pptn), 0) AS pptn, avg(d.air_temp) AS air_temp,
    count(*) FILTER (round(d.pptn, 9) > 0) AS rain_day,
    count(*) FILTER (round(d.pptn, 9) > 8.2) AS pptn_intense,
    count(*) FILTER (round(d.air_temp, 9) < 0) AS temp_subzero
FROM {{daily_weather}} d
GROUP BY site_id, period_end
