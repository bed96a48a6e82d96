WITH parsed AS (
    SELECT order_id, customer_id, order_status,
           CASE WHEN regexp_full_match(COLUMNS('_(timestamp|at|date)$'), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                THEN try_strptime(COLUMNS('_(timestamp|at|date)$'), '%Y-%m-%d %H:%M:%S') END
    FROM raw_orders
)
SELECT order_id, customer_id, lower(order_status) AS order_status,
       order_purchase_timestamp AS purchase_ts, order_approved_at AS approved_ts,
       order_delivered_carrier_date AS carrier_ts, order_delivered_customer_date AS delivered_ts,
       order_estimated_delivery_date AS estimated_ts
FROM parsed
