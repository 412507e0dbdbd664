WITH cells AS (
    SELECT structure, node, r, q, given, node_state, count(*) AS n
    FROM {{candidate_families}}
    GROUP BY ALL
),
combinations AS (
    SELECT structure, node, r, q, sum(n) AS nj, sum(n * ln(n)) - nj * ln(nj) AS loglik,
        lgamma(1 / q) - lgamma(1 / q + nj) + sum(lgamma(1 / (r * q) + n) - lgamma(1 / (r * q))) AS bde
    FROM cells
    GROUP BY structure, node, r, q, given
),
by_node AS (
    SELECT structure, sum(nj) AS n, (r - 1) * q AS k, sum(loglik) AS l, sum(bde) AS b
    FROM combinations
    GROUP BY structure, node, r, q
)
SELECT structure, n::BIGINT AS n_rows, sum(k)::BIGINT AS n_params, sum(l) AS loglik,
    sum(l - k) AS aic, sum(l - k * ln(n) / 2) AS bic, sum(b) AS bde
FROM by_node
GROUP BY structure, n
