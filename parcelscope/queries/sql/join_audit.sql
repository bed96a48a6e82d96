SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, 'raw_customers' AS points_to,
       (SELECT count(*) FROM raw_orders) AS rows_before, count(*) AS rows_after,
       count(*) - count(r.customer_id) AS rows_unmatched
FROM raw_orders l LEFT JOIN raw_customers r ON l.customer_id = r.customer_id
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, 'raw_orders' AS points_to,
       (SELECT count(*) FROM raw_order_items) AS rows_before, count(*) AS rows_after,
       count(*) - count(r.order_id) AS rows_unmatched
FROM raw_order_items l LEFT JOIN raw_orders r ON l.order_id = r.order_id
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, 'raw_products' AS points_to,
       (SELECT count(*) FROM raw_order_items) AS rows_before, count(*) AS rows_after,
       count(*) - count(r.product_id) AS rows_unmatched
FROM raw_order_items l LEFT JOIN raw_products r ON l.product_id = r.product_id
UNION ALL
SELECT 'raw_order_items' AS table_name, 'seller_id' AS column_name, 'raw_sellers' AS points_to,
       (SELECT count(*) FROM raw_order_items) AS rows_before, count(*) AS rows_after,
       count(*) - count(r.seller_id) AS rows_unmatched
FROM raw_order_items l LEFT JOIN raw_sellers r ON l.seller_id = r.seller_id
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'order_id' AS column_name, 'raw_orders' AS points_to,
       (SELECT count(*) FROM raw_order_payments) AS rows_before, count(*) AS rows_after,
       count(*) - count(r.order_id) AS rows_unmatched
FROM raw_order_payments l LEFT JOIN raw_orders r ON l.order_id = r.order_id
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'order_id' AS column_name, 'raw_orders' AS points_to,
       (SELECT count(*) FROM raw_order_reviews) AS rows_before, count(*) AS rows_after,
       count(*) - count(r.order_id) AS rows_unmatched
FROM raw_order_reviews l LEFT JOIN raw_orders r ON l.order_id = r.order_id
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'raw_geolocation' AS points_to,
       (SELECT count(*) FROM raw_customers) AS rows_before, count(*) AS rows_after,
       count(*) - count(r.geolocation_zip_code_prefix) AS rows_unmatched
FROM raw_customers l LEFT JOIN raw_geolocation r ON l.customer_zip_code_prefix = r.geolocation_zip_code_prefix
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'raw_geolocation' AS points_to,
       (SELECT count(*) FROM raw_sellers) AS rows_before, count(*) AS rows_after,
       count(*) - count(r.geolocation_zip_code_prefix) AS rows_unmatched
FROM raw_sellers l LEFT JOIN raw_geolocation r ON l.seller_zip_code_prefix = r.geolocation_zip_code_prefix
UNION ALL
SELECT 'raw_products' AS table_name, 'product_category_name' AS column_name, 'raw_category_translation' AS points_to,
       (SELECT count(*) FROM raw_products) AS rows_before, count(*) AS rows_after,
       count(*) - count(r.product_category_name) AS rows_unmatched
FROM raw_products l LEFT JOIN raw_category_translation r ON l.product_category_name = r.product_category_name
