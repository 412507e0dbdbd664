SELECT site_id, obs_date, avg(nullif(pti, 'NaN')) AS pti,
    avg(nullif(biovolume, 'NaN')) AS biovolume, avg(nullif(cyano, 'NaN')) AS cyano
FROM ecology_samples
GROUP BY site_id, obs_date
