SELECT product_id, ifnull(product_category_name, 'unknown') AS product_category_name,
       ifnull(COLUMNS('_(g|cm)$'), median(COLUMNS('_(g|cm)$')) OVER ()),
       CAST(p.product_weight_g IS NULL AND count(p.product_weight_g) OVER () > 0 AS INTEGER)
       + CAST(p.product_length_cm IS NULL AND count(p.product_length_cm) OVER () > 0 AS INTEGER)
       + CAST(p.product_height_cm IS NULL AND count(p.product_height_cm) OVER () > 0 AS INTEGER)
       + CAST(p.product_width_cm IS NULL AND count(p.product_width_cm) OVER () > 0 AS INTEGER) AS n_imputed
FROM raw_products p
