PIVOT {{yearly_classes}}
ON node IN (
    tp_es, tp_ls, tp_prev, chla_es, chla_ls, chla_prev, colour_es, colour_ls, colour_prev,
    cyano_es, cyano_ls, cyano_prev, rain_es, rain_days_winter, temp_ls, windy_days_ls, calm_days_ls
)
USING max(node_state)
GROUP BY survey_lake_id, obs_year
