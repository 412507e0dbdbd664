SELECT site_id, obs_date,
    avg(nullif(chla, 'NaN')) AS chla, avg(nullif(tp, 'NaN')) AS tp,
    avg(ss_min) FILTER (ss_min <= 25) AS ss_min, avg(ss) FILTER (ss <= 25) AS ss,
    avg(nullif(toc, 'NaN')) AS toc, avg(nullif(tdp, 'NaN')) AS tdp
FROM lake_samples
GROUP BY site_id, obs_date
