WITH cells AS (
    FROM {{grid_cell_table}} WHERE var_name IN ('RR', 'TG') AND year(obs_date) BETWEEN 1970 AND 2019
),
centres AS (
    SELECT ix, iy, lon, lat
    FROM (SELECT DISTINCT ix, iy, ix * 1e3 + 500 AS x, iy * 1e3 + 500 AS y FROM cells),
    LATERAL {{map_to_degrees}}
),
inside AS MATERIALIZED (
    SELECT basin_id, ix, iy
    FROM centres JOIN {{basin_boxes}} ON lon BETWEEN west AND east AND lat BETWEEN south AND north
)
SELECT basin_id, var_name, obs_date, count(*) AS n_cells, min(cell_value) AS min_value,
    max(cell_value) AS max_value, avg(cell_value) AS mean_value
FROM inside JOIN cells USING (ix, iy)
GROUP BY ALL
