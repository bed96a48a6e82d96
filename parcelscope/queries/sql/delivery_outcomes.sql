-- uses: stage_orders
SELECT order_id, purchase_ts, estimated_ts, delivered_ts,
       CAST(year(purchase_ts) AS INTEGER) AS ano_compra,
       CAST(month(purchase_ts) AS INTEGER) AS mes_compra,
       CAST(dayofweek(purchase_ts) AS INTEGER) AS dia_semana_compra,
       CAST(round(date_diff('second', purchase_ts, estimated_ts) / 864) / 100 AS DECIMAL(18, 2)) AS prazo_prometido_dias,
       CAST(round(date_diff('second', purchase_ts, delivered_ts) / 864) / 100 AS DECIMAL(18, 2)) AS lead_time_dias,
       CAST(round(date_diff('second', estimated_ts, delivered_ts) / 864) / 100 AS DECIMAL(18, 2)) AS atraso_dias,
       CAST((delivered_ts > estimated_ts) IS TRUE AS INTEGER) AS flag_atraso
FROM stage_orders
WHERE order_status = 'delivered' AND delivered_ts IS NOT NULL AND year(purchase_ts) >= 2017
