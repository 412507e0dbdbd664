-- The status classes of the enclosing row's tp_lake, chla_lake and cyano.
SELECT
    CASE WHEN round(tp_lake, 9) < 20 THEN 'HG' WHEN round(tp_lake, 9) < 39 THEN 'M'
        WHEN tp_lake IS NOT NULL THEN 'PB' END AS status_tp,
    CASE WHEN round(chla_lake, 9) < 10.5 THEN 'HG' WHEN round(chla_lake, 9) < 20 THEN 'M'
        WHEN chla_lake IS NOT NULL THEN 'PB' END AS status_chla,
    CASE WHEN round(cyano, 9) < 1 THEN 'HG' WHEN round(cyano, 9) < 2 THEN 'M'
        WHEN cyano IS NOT NULL THEN 'PB' END AS status_cyano
