SELECT * EXCLUDE (r, q), n_rows / nullif(n_parent_rows, 0) AS prob FROM {{network_counts}}
