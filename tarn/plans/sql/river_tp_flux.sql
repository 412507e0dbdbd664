WITH samples AS {{daily_river_phosphorus}}
SELECT d.site_id, d.obs_date, d.q, if(a.obs_date = d.obs_date, a.tp_catch, NULL) AS tp,
    CASE WHEN d.obs_date - a.obs_date <= 31 THEN a.tp_catch + coalesce(
        (b.tp_catch - a.tp_catch) * (d.obs_date - a.obs_date) / (b.obs_date - a.obs_date), 0)
    END AS tp_interp,
    d.q * tp_interp * 0.0864 AS tp_flux
FROM {{daily_discharge}} d
ASOF LEFT JOIN samples a ON a.site_id = d.site_id AND a.obs_date <= d.obs_date
ASOF LEFT JOIN samples b ON b.site_id = d.site_id AND b.obs_date > d.obs_date
