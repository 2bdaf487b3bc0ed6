WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                  'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest(range(1, 6)) AS size FROM pieces),
occurrences AS (
    SELECT lang, size,
           unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM split
),
counts AS (SELECT lang, size, phrase, count(*) AS a FROM occurrences GROUP BY ALL),
totals AS (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang),
frequent AS (FROM counts WHERE a >= 100),
cuts AS (
    SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM frequent own
    WHERE NOT EXISTS (FROM frequent longer
                      WHERE longer.lang = own.lang AND longer.size > own.size AND longer.a >= own.a
                        AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
),
scored AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, tail.a AS r, n,
           (1000 * c.a::HUGEINT * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts c
    JOIN frequent head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN frequent tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    JOIN totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
