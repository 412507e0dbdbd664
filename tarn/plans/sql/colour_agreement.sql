SELECT site_id, count(*) AS n_pairs, avg(waterworks_colour) - avg(agency_colour) AS mean_difference,
    sqrt(avg(pow(waterworks_colour - agency_colour, 2))) AS rms_difference,
    avg(waterworks_colour) / nullif(avg(agency_colour), 0) AS ratio
FROM {{paired_colour}}
GROUP BY site_id
