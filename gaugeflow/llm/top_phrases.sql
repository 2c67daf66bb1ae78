-- Each length of phrase is counted on its own here.
WITH pieces AS (
    SELECT row_number() OVER () AS piece, lang, regexp_extract_all(part, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS part
        FROM documents
    )
), windows AS (
    SELECT lang, word AS x, lead(word) OVER w AS y, lead(word, 2) OVER w AS z
    FROM (
        SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces
    )
    WINDOW w AS (PARTITION BY piece ORDER BY place)
), ones AS (
    SELECT lang, x, count(*) AS a FROM windows GROUP BY ALL
), twos AS (
    SELECT lang, x, y, count(*) AS a FROM windows WHERE y IS NOT NULL GROUP BY ALL HAVING a >= 10
), threes AS (
    SELECT lang, x, y, z, count(*) AS a FROM windows WHERE z IS NOT NULL GROUP BY ALL HAVING a >= 10
), parts AS (
    SELECT lang, x AS part, a AS f FROM ones UNION ALL SELECT lang, x || ' ' || y, a FROM twos
), cuts AS (
    SELECT lang, a, 1 AS k, x AS head, y AS rest FROM twos
    UNION ALL SELECT lang, a, 1, x, y || ' ' || z FROM threes
    UNION ALL SELECT lang, a, 2, x || ' ' || y, z FROM threes
), scored AS (
    SELECT c.lang, head || ' ' || rest AS phrase, a, h.f AS l, t.f AS r,
           ((1000000::HUGEINT * a * a) // (h.f::HUGEINT * t.f))::BIGINT AS score
    FROM cuts c
    JOIN parts h ON h.lang = c.lang AND h.part = head
    JOIN parts t ON t.lang = c.lang AND t.part = rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
), around AS (
    SELECT lang, unnest([x || ' ' || y, y || ' ' || z]) AS phrase, a FROM threes
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored s JOIN (SELECT lang, sum(a)::BIGINT AS n FROM ones GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    FROM around o WHERE o.lang = s.lang AND o.phrase = s.phrase AND 100 * o.a >= 50 * s.a
)
QUALIFY rank <= 2000
