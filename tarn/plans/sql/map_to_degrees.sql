-- The enclosing row's map point (x, y) in degrees, by Snyder's formulas and one Newton step.
SELECT lon, degrees(phi + pow(1 - e2 * pow(sin(phi), 2), 2) / (2 * cos(phi)) * (
    qp * sin(beta) / (1 - e2) - sin(phi) / (1 - e2 * pow(sin(phi), 2)) - atanh(e * sin(phi)) / e
)) AS lat
FROM {{map_constants}},
LATERAL (SELECT (x - 4321000) / d AS u, (y - 3210000) * d AS v, sqrt(u * u + v * v) AS rho,
    2 * asin(rho / (2 * rq)) AS c),
LATERAL (SELECT asin(cos(c) * sin(beta0) + v * sin(c) * cos(beta0) / rho) AS beta,
    10 + degrees(atan2(u * sin(c), rho * cos(beta0) * cos(c) - v * sin(beta0) * sin(c))) AS lon),
LATERAL (SELECT beta + (e2 / 3 + 31 * e2 * e2 / 180) * sin(2 * beta)
    + 23 * e2 * e2 / 360 * sin(4 * beta) AS phi)
