-- uses: fact_orders
SELECT make_date(ano_compra, mes_compra, 1) AS mes, uf_cliente, count(*) AS orders,
       count(*) FILTER (flag_atraso = 1) AS late_orders, avg(flag_atraso) AS late_rate,
       avg(lead_time_dias) AS avg_lead_time
FROM fact_orders
GROUP BY ALL
