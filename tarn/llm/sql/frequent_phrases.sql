-- Each language's 2000 best phrases of two to five words that occur at least 100 times.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang,
        unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
    FROM pieces, range(1, 6) AS sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 100
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND longer.a = c.a AND len(longer.words) > len(c.words)
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
), scored AS (
    SELECT c.lang, phrase, a, head.f AS l, tail.f AS r, n,
        ((1000::HUGEINT * a * n) // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN totals t ON t.lang = c.lang
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
