SELECT product_category_name FROM raw_products WHERE product_category_name IS NOT NULL
EXCEPT
SELECT product_category_name FROM raw_category_translation
