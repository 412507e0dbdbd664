-- The seasonal matrix and its temperature class as one row per cell. Text cells have no number.
SELECT site_id, period_end, feature, cell IS NULL AS is_missing,
    feature IN ('season', 'temp_class') AS is_text, TRY_CAST(cell AS DOUBLE) AS v
FROM (
    SELECT site_id, period_end, if(round(air_temp, 9) > 11, 'warm', 'cold') AS temp_class,
        COLUMNS(* EXCLUDE (site_id, period_end))::VARCHAR
    FROM {{seasonal_matrix}}
)
UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (site_id, period_end))))
