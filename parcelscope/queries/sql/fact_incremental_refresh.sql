-- uses: raw_orders=merge_order_updates fact_orders
SELECT * FROM fact_orders
