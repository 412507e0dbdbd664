WITH months AS (
    SELECT site_id, date_trunc('month', obs_date) AS m, avg(pptn) AS pptn, avg(air_temp) AS air_temp,
        avg(chla) AS y
    FROM {{daily_weather}} LEFT JOIN {{daily_chemistry}} USING (site_id, obs_date)
    GROUP BY site_id, m
),
calendar AS (
    SELECT site_id, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m
    FROM months
    GROUP BY site_id
)
SELECT site_id, last_day(m) AS ds, pptn, air_temp, y
FROM calendar LEFT JOIN months USING (site_id, m)
WHERE year(m) BETWEEN 1981 AND 2016
