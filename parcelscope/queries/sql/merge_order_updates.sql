WITH versions AS (
    SELECT *, CAST(0 AS BIGINT) AS revision FROM raw_orders
    UNION ALL
    SELECT * EXCLUDE (exported_at) FROM raw_order_updates
)
SELECT *, CASE WHEN order_id NOT IN (SELECT order_id FROM raw_order_updates) THEN 'kept'
               WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'updated'
               ELSE 'inserted' END AS outcome
FROM versions
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
