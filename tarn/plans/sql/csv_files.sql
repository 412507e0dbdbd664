-- The inbox's CSV files as lines, with the header and whether the file is accepted.
WITH texts AS (
    SELECT file_id, site_id, received_at,
        string_split(regexp_replace(try(decode(content)), '^\x{FEFF}', ''), chr(10)) AS raw
    FROM inbox_files
    WHERE file_name ILIKE '%.csv'
),
split AS (SELECT *, [regexp_replace(line, '\r$', '') FOR line IN raw] AS lines FROM texts),
headed AS (SELECT *, [trim(name, ' ') FOR name IN string_split(lines[1], ',')] AS names FROM split)
SELECT *, coalesce(
    names[1] = 'Date' AND len(list_distinct(names)) = len(names) AND NOT list_contains(names, ''),
    false
) AS file_accepted
FROM headed
