SELECT * FROM {{daily_colour}}
WHERE obs_date >= DATE '1998-01-01' AND agency_colour IS NOT NULL AND waterworks_colour IS NOT NULL
