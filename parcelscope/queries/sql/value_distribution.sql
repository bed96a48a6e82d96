SELECT column_name, value, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (
    SELECT 'order_status' AS column_name, order_status AS value FROM raw_orders
    UNION ALL
    SELECT 'review_score', CAST(review_score AS VARCHAR) FROM raw_order_reviews
)
GROUP BY column_name, value
QUALIFY value IS NOT NULL
