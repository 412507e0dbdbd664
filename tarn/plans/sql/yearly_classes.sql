SELECT survey_lake_id, obs_year, node,
    if(v IS NULL, NULL, levels[len([b FOR b IN bounds IF b::DOUBLE <= v]) + 1]) AS node_state
FROM {{yearly_values}} JOIN {{expert_nodes}} ON node = var_name
