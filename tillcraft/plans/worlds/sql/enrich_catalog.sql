WITH options AS (
    SELECT *, row_number() OVER (list ORDER BY again, sk) - 1 AS place, count(*) OVER list AS n
    FROM (SELECT *, false AS again FROM master_data
          UNION ALL SELECT *, true FROM master_data WHERE kind = 'brand' AND hero)
    WINDOW list AS (PARTITION BY kind, parent_sk)
),
categorized AS (
    SELECT i_item_sk, coalesce(trim(i_class, ' '), '') AS own, sha256(own || ':fold') AS fold,
           (SELECT min(sk) FROM master_data
            WHERE kind = 'category' AND code = trim(i_category, ' ') AND code <> '') AS category_sk
    FROM item_dim
),
classed AS (
    SELECT i_item_sk, category_sk, o.sk AS fold_sk,
           (SELECT min(sk) FROM master_data WHERE kind = 'class' AND parent_sk = category_sk AND code = own) AS own_sk
    FROM categorized JOIN options o ON o.kind = 'class' AND o.parent_sk = category_sk
    WHERE place = list_reduce(list_transform(range(1, 65), lambda i: ('0x' || fold[i])::BIGINT),
                                  lambda rest, digit: (rest * 16 + digit) % n)
),
wanted AS (
    SELECT i_item_sk, own_sk IS NULL AS folded, coalesce(own_sk, fold_sk) AS class_sk,
           unnest(['brand', 'product_line', 'size', 'container']) AS kind,
           unnest([class_sk, class_sk, category_sk, category_sk]) AS parent_sk,
           sha256(i_item_sk || ':' || unnest(['brand', 'line', 'size', 'container'])) AS digest
    FROM classed
),
picks AS (
    SELECT i_item_sk, folded, class_sk, kind, unnest(['en', 'cs']) AS locale, unnest([name, name_cs]) AS text
    FROM wanted JOIN options USING (kind, parent_sk)
    WHERE place = list_reduce(list_transform(range(1, 65), lambda i: ('0x' || digest[i])::BIGINT),
                                  lambda rest, digit: (rest * 16 + digit) % n)
),
items AS (
    SELECT i_item_sk, locale, folded, class_sk, sha256(i_item_sk || ':model') AS model,
           map(list(kind), list(coalesce(text, ''))) AS shown
    FROM picks GROUP BY 1, 2, 3, 4 HAVING count(*) = 4
)
SELECT i_item_sk, locale, code AS class_code, folded, shown['brand'] AS brand,
       left(shown['brand'] || ' ' || shown['product_line'] || ' MX-'
            || to_base(list_reduce(list_transform(range(1, 65), lambda i: ('0x' || model[i])::BIGINT),
                                  lambda rest, digit: (rest * 16 + digit) % 46656), 36), 50) AS product_name,
       shown['size'] AS size, shown['container'] AS container
FROM items JOIN master_data ON kind = 'class' AND sk = class_sk
