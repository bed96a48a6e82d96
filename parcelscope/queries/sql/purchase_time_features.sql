-- uses: fact_orders
SELECT order_id, uf_cliente, uf_seller,
       ifnull(CAST(f.distancia_km AS DOUBLE), median(CAST(f.distancia_km AS DOUBLE)) OVER ()) AS distancia_km,
       f.distancia_km IS NULL AND count(f.distancia_km) OVER () > 0 AS distance_imputed,
       categoria_principal, mes_compra, dia_semana_compra, prazo_prometido_dias, qtd_itens, qtd_sellers,
       valor_produtos, frete_total, peso_total_g
FROM fact_orders f
