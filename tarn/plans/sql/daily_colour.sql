-- Each provider's mean colour per site and day.
SELECT site_id, obs_date,
    avg(colour) FILTER (provider <> 'waterworks') AS agency_colour,
    avg(colour) FILTER (provider = 'waterworks') AS waterworks_colour
FROM lake_samples
WHERE NOT isnan(colour)
GROUP BY ALL
