-- Each edge's height, limited to a cell, integrated over the part of the edge above that cell.
WITH edges AS (
    SELECT *, unnest(range(floor(least(x, x2) / 1000)::INT, ceil(greatest(x, x2) / 1000)::INT))::INT AS ix
    FROM {{ring_edges}}
    WHERE x <> x2
),
grid_rows AS (
    SELECT basin_id, unnest(range(floor(min(y) / 1000)::INT, ceil(max(y) / 1000)::INT))::INT AS iy
    FROM basin_vertices
    GROUP BY basin_id
),
pieces AS (
    SELECT basin_id, ix, iy, sign(ring_area) * if(ring_no = 0, 1, -1) AS direction,
        least(greatest(x, ix * 1000), ix * 1000 + 1000) AS xa,
        least(greatest(x2, ix * 1000), ix * 1000 + 1000) AS xb,
        y - iy * 1000 + (y2 - y) * (xa - x) / (x2 - x) AS ha,
        y - iy * 1000 + (y2 - y) * (xb - x) / (x2 - x) AS hb,
        least(greatest(ha, 0), 1000) AS ca, least(greatest(hb, 0), 1000) AS cb
    FROM edges JOIN grid_rows USING (basin_id)
)
SELECT basin_id, ix, iy, sum(direction * (xb - xa) * if(ca = cb, ca,
    ((cb - ca) * (cb + ca) / 2 + 1000 * (greatest(hb, 1000) - greatest(ha, 1000))) / (hb - ha)
)) AS area_m2
FROM pieces
GROUP BY basin_id, ix, iy
HAVING area_m2 > 1
