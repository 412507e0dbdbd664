SELECT site_id, obs_date, colour, chla, tp, ss_min, ss, toc, tdp, pti, biovolume, cyano
FROM {{daily_chemistry}}
FULL JOIN {{daily_ecology}} USING (site_id, obs_date)
LEFT JOIN {{colour_splice}} USING (site_id, obs_date)
