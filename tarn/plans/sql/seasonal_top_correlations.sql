WITH correlations AS (
    SELECT target, site_id, season_slice, feature, count(*) AS n_pairs,
        corr(v, target_value) AS pearson_r
    FROM {{seasonal_target_values}}
    JOIN (VALUES ('all', [1, 4, 7, 10]), ('summ', [7]), ('aut', [10])) slices(season_slice, ends)
        ON list_contains(ends, month(period_end))
    WHERE v IS NOT NULL AND feature <> target
    GROUP BY ALL
    HAVING count(DISTINCT round(v, 9)) > 1 AND count(DISTINCT round(target_value, 9)) > 1
)
SELECT target, site_id, season_slice,
    (row_number() OVER (
        PARTITION BY target, site_id, season_slice ORDER BY round(abs(pearson_r), 6) DESC, feature
    ))::INT AS rank_no,
    feature, n_pairs, pearson_r
FROM correlations
QUALIFY rank_no <= 10
