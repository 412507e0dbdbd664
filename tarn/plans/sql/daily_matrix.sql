SELECT * EXCLUDE (
    wind_under_q10, wind_under_q30, wind_under_q50, wind_over_q50, wind_over_q70, wind_over_q90
)
FROM {{flagged_days}}
