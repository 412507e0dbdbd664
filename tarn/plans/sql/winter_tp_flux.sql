WITH months AS (
    SELECT site_id, year(obs_date) * 12 + month(obs_date) - 1 AS m,
        CASE WHEN count(q) > 0 AND count(tp) > 0 THEN coalesce(sum(tp_flux), 0) END AS flux
    FROM {{river_tp_flux}}
    GROUP BY ALL
),
calendar AS (
    SELECT site_id, min(m) AS first_m, unnest(generate_series(min(m), max(m))) AS m
    FROM months
    GROUP BY site_id
),
winters AS (
    SELECT site_id, ((m + 3) // 12)::INT AS winter_year, flux,
        coalesce(flux, lag(flux) OVER in_order, lead(flux) OVER in_order) AS filled
    FROM calendar LEFT JOIN months USING (site_id, m)
    WHERE m % 12 IN (9, 10, 11, 0, 1, 2) AND winter_year * 12 - 3 >= first_m
    WINDOW in_order AS (PARTITION BY site_id ORDER BY m)
)
SELECT site_id, winter_year, count(flux) AS n_observed, count(filled) AS n_months,
    if(count(filled) >= 4, sum(filled), NULL) AS flux_kg
FROM winters
GROUP BY site_id, winter_year
