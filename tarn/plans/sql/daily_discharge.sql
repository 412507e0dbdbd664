SELECT site_id, obs_date, avg(nullif(q, 'NaN')) AS q
FROM discharge_daily
WHERE obs_date >= DATE '1980-01-01'
GROUP BY site_id, obs_date
