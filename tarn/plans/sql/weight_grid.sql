WITH windows AS (
    SELECT basin_id, range(floor(min(x) / 1000)::INT - 2, ceil(max(x) / 1000)::INT + 2) AS xs,
        range(floor(min(y) / 1000)::INT - 2, ceil(max(y) / 1000)::INT + 2) AS ys
    FROM basin_vertices
    GROUP BY basin_id
),
cells AS (SELECT basin_id, i::INT AS ix, j::INT AS iy FROM windows, unnest(xs) a(i), unnest(ys) b(j))
SELECT basin_id, ix, iy, row_number() OVER (PARTITION BY basin_id ORDER BY ix, iy) - 1 AS cell_no,
    ix::BIGINT * 1000 + 500 AS x_centre, iy::BIGINT * 1000 + 500 AS y_centre,
    coalesce(area_m2, 0) AS area_m2
FROM cells LEFT JOIN {{overlap_weights}} USING (basin_id, ix, iy)
