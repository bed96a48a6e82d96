-- uses: stage_orders
SELECT order_id, CAST(floor(date_diff('second', estimated_ts, delivered_ts) / 86400) AS BIGINT) AS atraso_dias,
       CAST(atraso_dias > 0 AS INTEGER) AS flag_atraso
FROM stage_orders JOIN raw_orders r USING (order_id)
WHERE r.order_status = 'delivered' AND atraso_dias IS NOT NULL
