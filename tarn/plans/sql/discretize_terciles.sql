WITH cells AS {{yearly_values}},
bounds AS (
    SELECT survey_lake_id, var_name, quantile_cont(v, 0.333) AS lower_bound,
        quantile_cont(v, 0.667) AS upper_bound
    FROM cells
    GROUP BY ALL
)
SELECT survey_lake_id, obs_year, var_name, lower_bound, upper_bound,
    CASE WHEN round(v, 9) < round(lower_bound, 9) THEN 'L'
        WHEN round(v, 9) < round(upper_bound, 9) THEN 'M' WHEN v IS NOT NULL THEN 'H' END AS class_label,
    (strpos('LMH', class_label) - 1)::INT AS class_code
FROM cells JOIN bounds USING (survey_lake_id, var_name)
