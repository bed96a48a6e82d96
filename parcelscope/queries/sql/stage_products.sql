SELECT product_id, ifnull(product_category_name_english, 'unknown') AS categoria_en,
       ifnull(product_category_name, 'unknown') AS categoria_pt, COLUMNS('_(g|cm)$')
FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)
