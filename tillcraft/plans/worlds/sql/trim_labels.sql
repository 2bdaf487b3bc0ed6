SELECT i_item_sk, rtrim(i_product_name, ' ') AS i_product_name, rtrim(i_brand, ' ') AS i_brand,
       rtrim(i_class, ' ') AS i_class, rtrim(i_category, ' ') AS i_category, rtrim(i_manufact, ' ') AS i_manufact,
       rtrim(i_size, ' ') AS i_size, rtrim(i_container, ' ') AS i_container
FROM item_dim
