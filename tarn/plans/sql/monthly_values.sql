-- The monthly matrix as one row per cell. Text cells have no number.
SELECT site_id, period_end, feature, cell IS NULL AS is_missing,
    feature = 'season' OR feature LIKE 'status%' AS is_text, TRY_CAST(cell AS DOUBLE) AS v
FROM (SELECT site_id, period_end, COLUMNS(* EXCLUDE (site_id, period_end))::VARCHAR FROM {{monthly_matrix}})
UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (site_id, period_end))))
