SELECT site_id, period_end, var_name, status
FROM {{monthly_aggregates}}
UNPIVOT INCLUDE NULLS (status FOR var_name IN (status_tp, status_chla, status_cyano))
