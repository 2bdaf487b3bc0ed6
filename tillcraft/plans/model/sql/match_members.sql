WITH texts AS (
    SELECT kind, if(kind = 'term', sk, NULL) AS term_sk, rtrim(name, ' ') AS text
    FROM master_data WHERE kind IN ('term', 'store', 'warehouse')
    UNION SELECT 'brand', NULL, rtrim(i_brand, ' ') FROM item_dim
    UNION SELECT 'product', NULL, rtrim(i_product_name, ' ') FROM item_dim
),
forms AS (
    SELECT *, regexp_replace(trim(lower(nfc_normalize(text)), ' '), ' +', ' ', 'g') AS form,
           strip_accents(form) AS folded, length(form) AS n, string_split(form, ' ') AS words
    FROM texts WHERE trim(text, ' ') <> ''
),
pairs AS (
    SELECT t.term_sk, m.kind AS attribute, m.text AS member,
           CASE WHEN t.form = m.form THEN 'exact'
                -- levenshtein() counts bytes here, so one edit is spelled out as equal heads and equal tails.
                WHEN abs(t.n - m.n) <= 1 AND len(list_filter(
                    range(greatest(t.n, m.n)),
                    lambda i: left(t.form, i) = left(m.form, i)
                              AND right(t.form, greatest(t.n, m.n) - i - 1) = right(m.form, greatest(t.n, m.n) - i - 1)
                )) > 0 THEN 'typo'
                WHEN t.folded = m.folded AND t.folded <> '' THEN 'folded'
                WHEN list_has_all(m.words, t.words) THEN 'tokens' END AS method
    FROM forms t JOIN forms m ON t.kind = 'term' AND m.kind <> 'term'
)
SELECT *, (CASE method WHEN 'exact' THEN 1.00 WHEN 'typo' THEN 0.95 WHEN 'folded' THEN 0.90 END)::DECIMAL(3, 2) AS score
FROM pairs
WHERE method IS NOT NULL
