-- The flagged days, with an empty row for every day that is absent inside a site's record.
WITH days AS {{flagged_days}},
calendar AS (
    SELECT site_id,
        unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM days
    GROUP BY site_id
)
SELECT *, 1 / nullif(q, 0) AS rel_res_time FROM calendar LEFT JOIN days USING (site_id, obs_date)
