-- The cells of each target's monthly matrix, winter wind being a fifth target.
WITH cells AS {{monthly_values}},
targets(target, left_out) AS (VALUES
    ('tp_lake', 'biovolume|pti|status|chla_|colour_|cyano'),
    ('chla_lake', 'biovolume|pti|status|cyano|rel_res_time'),
    ('cyano', 'biovolume|pti|status|rel_res_time'),
    ('colour_lake', 'biovolume|pti|status|chla_|cyano'),
    ('wind_over_q50_wintersum', 'wind_')
),
kept AS MATERIALIZED (
    SELECT target, feature
    FROM targets, (SELECT DISTINCT feature FROM cells)
    WHERE feature = target OR NOT regexp_matches(feature, '^(' || left_out || ')')
),
observed AS MATERIALIZED (
    SELECT target, site_id, period_end, v AS target_value
    FROM targets JOIN cells ON feature = target
    WHERE v IS NOT NULL
)
SELECT *
FROM cells JOIN observed USING (site_id, period_end) SEMI JOIN kept USING (target, feature)
