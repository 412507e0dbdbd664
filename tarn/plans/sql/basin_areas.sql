SELECT basin_id, count(*) FILTER (ring_no = 0) AS n_polygons, count(*) FILTER (ring_no <> 0) AS n_holes,
    sum(if(ring_no = 0, area, -area)) AS area_m2, sum(if(ring_no = 0, 0, area)) AS hole_area_m2
FROM (SELECT basin_id, polygon_no, ring_no, abs(min(ring_area)) AS area FROM {{ring_edges}} GROUP BY ALL)
GROUP BY basin_id
