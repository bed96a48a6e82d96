-- uses: selected_orders
-- Every figure of the orders, for each attribute that a report or a visual groups by.
WITH long AS (
    SELECT *, unnest(map_entries(MAP {
        'total': 'total', 'month': ano_mes, 'quarter': ano_trimestre, 'weekday': dia_semana_nome,
        'category': categoria_principal, 'segment': segmento, 'payment_type': tipo_pagamento,
        'score': CAST(review_score AS VARCHAR), 'delay_band': faixa_atraso,
        'delivery_status': situacao_entrega, 'seller_profile': perfil_seller,
        'customer_state': uf_cliente, 'seller_state': uf_seller, 'state_map': uf_cliente_nome,
        'region': regiao_cliente, 'origin_region': regiao_seller, 'route': rota,
        'frequency': faixa_pedidos, 'experience': situacao_cliente, 'customer_type': tipo_cliente
    }), recursive := true)
    FROM selected_orders
    UNION ALL BY NAME
    SELECT 'total' AS key, 'total' AS value
)
SELECT if(key = 'total', 'cards', key) AS visual, value AS label,
       count(order_id) AS orders, count(review_score) AS reviews, avg(flag_atraso) AS late_rate,
       avg(flag_review_ruim) AS bad_review_rate, avg(CAST(review_score = 5 AS INTEGER)) AS promoter_rate,
       avg(review_score) AS avg_score, avg(lead_time_dias) AS avg_lead_time,
       avg(atraso_dias) FILTER (flag_atraso = 1) AS avg_delay, avg(prazo_prometido_dias) AS avg_promised_days,
       avg(valor_pago) AS avg_ticket, avg(frete_total) AS avg_freight, avg(peso_total_g) AS avg_weight,
       avg(qtd_itens) AS avg_items, avg(max_parcelas) AS avg_installments, avg(distancia_km) AS avg_distance,
       sum(valor_pago) AS revenue, sum(valor_pago) FILTER (flag_atraso = 1) AS revenue_at_risk,
       count(DISTINCT customer_unique_id) AS customers,
       count(DISTINCT customer_unique_id) FILTER (tipo_cliente = 'Recorrente') / nullif(customers, 0) AS repurchase_rate,
       revenue / nullif(customers, 0) AS revenue_per_customer
FROM long
GROUP BY key, value
