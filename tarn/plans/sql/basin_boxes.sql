WITH envelopes AS (
    SELECT basin_id, [max(x), min(x), min(x), max(x)] AS xs, [max(y), max(y), min(y), min(y)] AS ys
    FROM basin_vertices
    GROUP BY basin_id
),
points AS (
    SELECT basin_id, xs[corner + 1] + 2000 * cos(radians(90 * corner + 11.25 * step)) AS x,
        ys[corner + 1] + 2000 * sin(radians(90 * corner + 11.25 * step)) AS y
    FROM envelopes, range(4) corners(corner), range(9) steps(step)
)
SELECT basin_id, min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north
FROM points, LATERAL {{map_to_degrees}}
GROUP BY basin_id
