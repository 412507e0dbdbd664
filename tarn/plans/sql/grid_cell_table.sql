WITH newest AS (
    SELECT * FROM grid_slices
    QUALIFY row_number() OVER (PARTITION BY var_name, obs_date, ix0, iy0 ORDER BY slice_id DESC) = 1
),
grid_rows AS (
    SELECT var_name, obs_date, ix0, (iy0 + generate_subscripts(cell_values, 1) - 1)::INT AS iy,
        unnest(cell_values) AS row_values
    FROM newest
),
cells AS (
    SELECT var_name, obs_date, (ix0 + generate_subscripts(row_values, 1) - 1)::INT AS ix, iy,
        unnest(row_values) AS cell_value
    FROM grid_rows
)
SELECT * FROM cells WHERE NOT isnan(cell_value)
