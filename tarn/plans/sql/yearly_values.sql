SELECT survey_lake_id, obs_year, var_name, nullif(v, 'NaN') AS v
FROM (SELECT DISTINCT * FROM survey_years)
UNPIVOT INCLUDE NULLS (v FOR var_name IN (COLUMNS(* EXCLUDE (survey_lake_id, obs_year))))
