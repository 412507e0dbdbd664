SELECT site_id, var_name, count(*) - count(v) AS n_missing, count(v) AS n_present,
    n_missing / count(*) AS missing_frac,
    (row_number() OVER (PARTITION BY site_id ORDER BY count(v), var_name))::INT AS rank_no
FROM {{daily_matrix}}
UNPIVOT INCLUDE NULLS (v FOR var_name IN (
    pptn, air_temp, wind_speed, pet, q, tp_catch, colour_lake, chla_lake, tp_lake, pti, biovolume,
    cyano
))
GROUP BY site_id, var_name
