WITH weights AS (SELECT *, sum(area_m2) OVER (PARTITION BY basin_id) AS total FROM {{overlap_weights}})
SELECT basin_id, var_name, obs_date,
    sum(cell_value * area_m2) / min(total) - if(var_name = 'TG', 273.15, 0) AS weighted_value,
    sum(cell_value * area_m2) / sum(area_m2) - if(var_name = 'TG', 273.15, 0) AS covered_value,
    sum(area_m2) / min(total) AS coverage
FROM weights JOIN {{grid_cell_table}} USING (ix, iy)
WHERE var_name IN ('RR', 'TG')
GROUP BY basin_id, var_name, obs_date
