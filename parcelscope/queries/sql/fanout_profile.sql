WITH sizes AS (
    SELECT 'raw_order_items' AS table_name, count(*) AS n FROM raw_order_items GROUP BY order_id
    UNION ALL SELECT 'raw_order_payments', count(*) FROM raw_order_payments GROUP BY order_id
    UNION ALL SELECT 'raw_order_reviews', count(*) FROM raw_order_reviews GROUP BY order_id
    UNION ALL SELECT unnest(['raw_order_items', 'raw_order_payments', 'raw_order_reviews']), NULL
)
SELECT table_name, count(n) AS n_orders, min(n) AS min_rows, max(n) AS max_rows, median(n) AS median_rows,
       count(*) FILTER (n > 1) AS n_multi, n_multi / nullif(n_orders, 0) AS multi_share
FROM sizes
GROUP BY table_name
