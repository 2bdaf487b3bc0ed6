WITH names AS (SELECT * FROM master_data WHERE kind IN ('category', 'reason', 'warehouse', 'size', 'container')),
uses AS (
    SELECT kind, code, count(*) AS items
    FROM (SELECT unnest(['category', 'size', 'container']) AS kind,
                 trim(unnest([i_category, i_size, i_container]), ' ') AS code FROM item_dim)
    WHERE code <> '' GROUP BY ALL
),
problems AS (
    SELECT kind, code, 'no_label' AS problem FROM uses ANTI JOIN names USING (kind, code)
    UNION SELECT kind, code, 'empty_en' FROM names WHERE coalesce(trim(name, ' '), '') = ''
    UNION SELECT kind, code, 'empty_cs' FROM names WHERE coalesce(trim(name_cs, ' '), '') = ''
    UNION SELECT kind, code, 'untranslated' FROM names
          WHERE rtrim(name, ' ') = rtrim(name_cs, ' ') AND rtrim(name, ' ') <> '' AND kind NOT IN ('size', 'container')
)
SELECT kind, code, problem, coalesce(items, 0) AS item_count
FROM problems LEFT JOIN uses USING (kind, code)
