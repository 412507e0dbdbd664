-- Every cutoff with each of its training and test rows.
WITH series AS {{forecast_monthly_series}},
cutoffs AS (
    SELECT site_id, max(ds) - 180 - unnest(range(0, max(ds) - min(ds) - 180 - 3650, 90))::INT AS cutoff
    FROM series
    GROUP BY site_id
)
SELECT *, ds <= cutoff AS is_training FROM cutoffs JOIN series USING (site_id) WHERE ds <= cutoff + 180
