WITH daily AS {{daily_colour}},
chosen AS (
    SELECT *, obs_date BETWEEN DATE '1999-01-01' AND DATE '2012-12-31'
        AND site_id IN (SELECT site_id FROM daily WHERE waterworks_colour IS NOT NULL) AS waterworks
    FROM daily
)
SELECT site_id, obs_date, if(waterworks, waterworks_colour, agency_colour) AS colour,
    if(waterworks, 'waterworks', 'agency') AS provider
FROM chosen
WHERE obs_date > DATE '1982-08-01' AND colour IS NOT NULL
