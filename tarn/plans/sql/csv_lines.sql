-- The non-blank data lines of accepted CSV files, and whether each line is accepted.
WITH numbered AS (
    SELECT file_id, site_id, received_at, names, unnest(lines) AS line,
        generate_subscripts(lines, 1)::INT AS line_no
    FROM {{csv_files}}
    WHERE file_accepted
),
split AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields
    FROM numbered
    WHERE line_no > 1 AND trim(line, ' ') <> ''
),
dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d')
            THEN try_strptime(fields[1], '%Y-%m-%d')
        WHEN regexp_full_match(fields[1], '\d\d/\d\d/\d{4}')
            THEN try_strptime(fields[1], '%d/%m/%Y')
        WHEN regexp_full_match(fields[1], '\d\d\.\d\d\.\d\d\.')
            THEN try_strptime(fields[1][1:6] || '20' || fields[1][7:8], '%d.%m.%Y')
        END::DATE AS obs_date
    FROM split
)
SELECT *, len(fields) = len(names) AND obs_date IS NOT NULL
    AND len([f FOR f IN fields[2:] IF NOT regexp_full_match(f, '(-?\d+(\.\d+)?)?')]) = 0 AS accepted
FROM dated
