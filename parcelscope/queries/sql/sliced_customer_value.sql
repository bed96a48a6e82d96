-- uses: labelled_orders
WITH base AS (
    SELECT tipo_cliente, count(*) AS customers, count(*) FILTER (recorrente = 1) AS repeat_customers
    FROM dim_customer
    GROUP BY ALL
)
SELECT ano_trimestre, tipo_cliente, customers, repeat_customers, repeat_customers / customers AS repurchase_rate,
       CAST(sum(valor_pago) AS DOUBLE) AS revenue,
       CAST(sum(valor_pago) FILTER (flag_atraso = 1) AS DOUBLE) AS revenue_at_risk,
       revenue / customers AS revenue_per_customer
FROM labelled_orders JOIN base USING (tipo_cliente)
GROUP BY ano_trimestre, tipo_cliente, customers, repeat_customers
