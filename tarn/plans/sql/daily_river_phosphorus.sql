SELECT site_id, obs_date, avg(tp) AS tp_catch
FROM river_samples
WHERE obs_date >= DATE '1980-01-01' AND NOT isnan(tp)
GROUP BY site_id, obs_date
