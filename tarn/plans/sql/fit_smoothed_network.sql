SELECT * EXCLUDE (r, q), (n_rows + 1 / (r * q)) / (n_parent_rows + 1 / q) AS prob
FROM {{network_counts}}
