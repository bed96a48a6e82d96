-- uses: labelled_orders
WITH selections AS (SELECT unnest(['all', 'peak_southeast', 'late_from_sp', 'repeat_home', 'launch']) AS selection),
selected AS (
    SELECT *, unnest([
        'all',
        CASE WHEN data_compra BETWEEN '2017-11-15' AND '2018-03-31' AND uf_cliente IN ('SP', 'RJ', 'MG')
             THEN 'peak_southeast' END,
        CASE WHEN flag_atraso = 1 AND uf_seller = 'SP' AND tipo_pagamento IN ('credit_card', 'boleto')
             THEN 'late_from_sp' END,
        CASE WHEN ano_compra = 2018 AND mes_compra <= 6 AND tipo_cliente = 'Recorrente'
                  AND categoria_principal IN ('home_linens', 'kitchen_pans') THEN 'repeat_home' END,
        CASE WHEN ano_compra = 2016 THEN 'launch' END
    ]) AS selection
    FROM labelled_orders
)
SELECT selection, count(order_id) AS orders, (SELECT count(*) FROM fact_orders) AS total_orders,
       avg(flag_atraso) AS late_rate, avg(review_score) AS avg_score, avg(flag_review_ruim) AS bad_review_rate,
       avg(lead_time_dias) AS avg_lead_time, CAST(sum(valor_pago) AS DOUBLE) AS revenue
FROM selections LEFT JOIN selected USING (selection)
GROUP BY selection
