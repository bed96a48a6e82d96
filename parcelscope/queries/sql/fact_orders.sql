-- uses: shipping_distance stage_customers stage_sellers rollup_payments stream_latest_review
SELECT order_id, customer_unique_id, uf_cliente, uf_seller, distancia_km, categoria_principal,
       purchase_ts, ano_compra, mes_compra, dia_semana_compra, prazo_prometido_dias, estimated_ts,
       delivered_ts, qtd_itens, qtd_sellers, valor_produtos, frete_total, peso_total_g, valor_pago,
       max_parcelas, tipo_pagamento, review_score, lead_time_dias, atraso_dias, flag_atraso, flag_review_ruim
FROM delivery_outcomes
JOIN raw_orders USING (order_id)
JOIN stage_customers USING (customer_id)
JOIN shipping_distance USING (order_id)
LEFT JOIN rollup_items USING (order_id)
LEFT JOIN rollup_payments USING (order_id)
LEFT JOIN stream_latest_review USING (order_id)
LEFT JOIN stage_sellers ON seller_id = seller_principal_id
