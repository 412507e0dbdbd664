SELECT file_id, site_id, line_no, obs_date,
    if(name = 'Cyano_biovol_mm3_per_m3', 'Cyano_biovol_mm3_per_l', name) AS var_name,
    TRY_CAST(field AS DOUBLE) / if(name = 'Cyano_biovol_mm3_per_m3', 1000, 1) AS reading
FROM (
    SELECT *, unnest(names[2:]) AS name, unnest(fields[2:]) AS field FROM {{csv_lines}} WHERE accepted
)
WHERE field <> ''
