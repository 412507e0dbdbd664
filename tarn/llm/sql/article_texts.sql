-- The main text of pages that mark it as their one article and escape only & < > and quotes.
WITH stripped AS (
    SELECT page_id, url, trim(regexp_replace(
        regexp_extract(coalesce(html, ''), '(?s)<article>(.*)</article>', 1),
        '(<[^>]*>|\s)+', ' ', 'g')) AS escaped
    FROM pages
)
SELECT page_id, url,
    escaped.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
        .replace('&#x27;', '''').replace('&amp;', '&') AS text,
    length(text) AS n_chars
FROM stripped
