-- The GRS80 ellipsoid and its equal-area sphere at 52 degrees north.
SELECT (2 - 1 / 298.257222101e0) / 298.257222101e0 AS e2, sqrt(e2) AS e, sin(radians(52)) AS s0,
    1 + (1 - e2) * atanh(e) / e AS qp, 6378137 * sqrt(qp / 2) AS rq,
    asin((1 - e2) * (s0 / (1 - e2 * s0 * s0) + atanh(e * s0) / e) / qp) AS beta0,
    6378137 * cos(radians(52)) / sqrt(1 - e2 * s0 * s0) / (rq * cos(beta0)) AS d
