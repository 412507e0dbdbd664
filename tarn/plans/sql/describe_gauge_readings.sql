SELECT site_id, var_name, count(value) AS n_values, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.01) AS q01,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.99) AS q99, max(value) AS max_value
FROM (SELECT site_id, var_name, if(isnan(reading), NULL, reading) AS value
      FROM (SELECT DISTINCT site_id, gauge_id, obs_date, rr, tg, wind, pet FROM weather_daily)
      UNPIVOT INCLUDE NULLS (reading FOR var_name IN (rr, tg, wind, pet)))
GROUP BY site_id, var_name
