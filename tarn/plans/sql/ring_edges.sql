-- Every edge of every ring, with the ring's area: positive if it runs clockwise.
WITH edges AS (
    SELECT *, coalesce(lead(x) OVER along, first(x) OVER along) AS x2,
        coalesce(lead(y) OVER along, first(y) OVER along) AS y2, first(y) OVER along AS y0
    FROM (SELECT DISTINCT * FROM basin_vertices)
    WINDOW along AS (PARTITION BY basin_id, polygon_no, ring_no ORDER BY seq_no)
)
SELECT *, sum((x2 - x) * ((y - y0) + (y2 - y0)) / 2)
    OVER (PARTITION BY basin_id, polygon_no, ring_no) AS ring_area
FROM edges
