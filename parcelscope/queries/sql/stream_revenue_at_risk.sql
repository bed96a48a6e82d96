-- uses: fact_incremental_refresh
SELECT ano_compra || '-T' || quarter(purchase_ts) AS ano_trimestre, count(*) AS orders,
       count(*) FILTER (flag_atraso = 1) AS late_orders, CAST(sum(valor_pago) AS DECIMAL(18, 2)) AS revenue,
       CAST(sum(valor_pago) FILTER (flag_atraso = 1) AS DECIMAL(18, 2)) AS revenue_at_risk
FROM fact_incremental_refresh
GROUP BY ALL
