WITH statuses AS (SELECT *, month(period_end) AS m FROM {{monthly_statuses}}),
modes AS (
    SELECT site_id, var_name, m, status AS usual
    FROM statuses
    WHERE status IS NOT NULL
    GROUP BY site_id, var_name, m, status
    QUALIFY row_number() OVER (PARTITION BY site_id, var_name, m ORDER BY count(*) DESC, status) = 1
)
SELECT site_id, period_end, var_name, coalesce(s.status, usual) AS status,
    CASE coalesce(s.status, usual) WHEN 'PB' THEN 0 WHEN 'M' THEN 1 WHEN 'HG' THEN 2 END AS status_code,
    s.status IS NULL AND usual IS NOT NULL AS imputed
FROM statuses s LEFT JOIN modes USING (site_id, var_name, m)
