-- uses: labelled_orders
SELECT regiao_cliente AS regiao, segmento, tipo_cliente,
       count(*) AS orders, count(review_score) AS reviews, avg(flag_atraso) AS late_rate,
       avg(flag_review_ruim) AS bad_review_rate, avg(CAST(review_score = 5 AS INTEGER)) AS promoter_rate,
       avg(review_score) AS avg_score, avg(lead_time_dias) AS avg_lead_time,
       avg(atraso_dias) FILTER (flag_atraso = 1) AS avg_delay, avg(prazo_prometido_dias) AS avg_promised_days,
       avg(valor_pago) AS avg_ticket, avg(frete_total) AS avg_freight, avg(peso_total_g) AS avg_weight,
       avg(qtd_itens) AS avg_items, avg(max_parcelas) AS avg_installments, avg(distancia_km) AS avg_distance,
       CAST(sum(valor_pago) AS DOUBLE) AS revenue,
       CAST(sum(valor_pago) FILTER (flag_atraso = 1) AS DOUBLE) AS revenue_at_risk,
       revenue_at_risk / nullif(revenue, 0) AS revenue_at_risk_rate
FROM labelled_orders
GROUP BY regiao_cliente, segmento, tipo_cliente
