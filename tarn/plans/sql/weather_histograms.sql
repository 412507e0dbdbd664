WITH days AS {{rain_and_wind_values}},
ranges AS (SELECT site_id, var_name, min(v) AS lo, max(v) AS hi FROM days GROUP BY ALL)
SELECT site_id, var_name, b::INT AS bin_no,
    lo + (b - 1) * (hi - lo) / 15 AS bin_low, lo + b * (hi - lo) / 15 AS bin_high,
    count(*) FILTER (b = if(round(lo, 9) = round(hi, 9), 1,
        least(15, floor(round(15 * (v - lo) / (hi - lo), 9)) + 1))) AS n_days
FROM days JOIN ranges USING (site_id, var_name), range(1, 16) bins(b)
GROUP BY ALL
