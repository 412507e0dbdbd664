SELECT survey_lake_id, count(v) AS n_values, quantile_cont(v, 0.33) AS lower_bound,
    quantile_cont(v, 0.66) AS upper_bound
FROM {{yearly_values}}
WHERE var_name IN ('colour_es', 'colour_ls')
GROUP BY survey_lake_id
