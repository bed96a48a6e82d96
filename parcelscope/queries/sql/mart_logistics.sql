-- uses: fact_orders
SELECT order_id, customer_unique_id, CAST(purchase_ts AS DATE) AS purchase_date,
       * EXCLUDE (order_id, customer_unique_id, purchase_ts, estimated_ts, delivered_ts, review_score, flag_review_ruim)
FROM fact_orders
