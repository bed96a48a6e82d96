-- uses: fact_orders stage_orders
WITH ids AS (
    SELECT order_id FROM raw_orders UNION SELECT order_id FROM raw_order_items UNION SELECT order_id FROM raw_order_payments
)
SELECT order_id,
       CASE WHEN customer_id IS NULL THEN 'unknown_order'
            WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
            WHEN delivered_ts IS NULL THEN 'no_delivery_time'
            WHEN purchase_ts IS NULL THEN 'no_purchase_time'
            WHEN year(purchase_ts) < 2017 THEN 'before_2017'
            WHEN customer_id NOT IN (SELECT customer_id FROM raw_customers) THEN 'no_customer'
            ELSE 'unexplained' END AS outcome
FROM ids LEFT JOIN stage_orders USING (order_id)
WHERE order_id NOT IN (SELECT order_id FROM fact_orders)
