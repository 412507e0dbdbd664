-- Each yearly variable with its class boundaries, its parents and its levels.
SELECT *, [['L', 'H'], ['L', 'M', 'H'], ['VL', 'L', 'M', 'H']][len(bounds)] AS levels
FROM (VALUES
    ('tp_es', [29.5, 39], ['tp_prev']),
    ('tp_ls', [20, 29.5, 39], ['tp_prev']),
    ('tp_prev', [26.4, 31.5], []),
    ('chla_es', [10.5, 20], ['chla_prev', 'rain_days_winter', 'tp_es']),
    ('chla_ls', [10.5, 20], ['chla_es', 'tp_ls', 'windy_days_ls']),
    ('chla_prev', [16.8], []),
    ('colour_es', [27.9, 49.6], ['colour_prev', 'rain_es']),
    ('colour_ls', [27.9, 49.6], ['colour_es', 'rain_es']),
    ('colour_prev', [26.9, 36.5, 60.4], []),
    ('cyano_es', [1, 2], ['chla_es', 'colour_es', 'cyano_prev']),
    ('cyano_ls', [1, 2], ['calm_days_ls', 'chla_ls', 'colour_ls', 'cyano_es', 'temp_ls']),
    ('cyano_prev', [0.531], []),
    ('rain_es', [220], []),
    ('rain_days_winter', [144], []),
    ('temp_ls', [10.9], []),
    ('windy_days_ls', [33.5], []),
    ('calm_days_ls', [43.5], [])
) nodes(node, bounds, parents)
