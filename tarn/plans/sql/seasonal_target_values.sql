-- The cells of each target's seasonal matrix.
WITH cells AS {{seasonal_values}},
targets(target, left_out) AS (VALUES
    ('cyano', 'temp_class'),
    ('chla_lake', 'cyano'),
    ('tp_lake', 'temp_class|cyano|chla_|colour_'),
    ('colour_lake', 'temp_class|season|cyano|chla_|tp_')
),
kept AS MATERIALIZED (
    SELECT target, feature
    FROM targets, (SELECT DISTINCT feature FROM cells)
    WHERE NOT regexp_matches(feature, '^(biovolume|pti|temp_subzero$|' || left_out || ')')
),
observed AS MATERIALIZED (
    SELECT target, site_id, period_end, v AS target_value
    FROM targets JOIN cells ON feature = target
    WHERE v IS NOT NULL
)
SELECT *
FROM cells JOIN observed USING (site_id, period_end) SEMI JOIN kept USING (target, feature)
