-- uses: fact_orders
SELECT customer_unique_id, count(*) AS n_pedidos, CAST(bool_or(flag_atraso = 1) AS INTEGER) AS teve_atraso,
       CAST(round(CAST(avg(review_score) AS DECIMAL(30, 10)), 2) AS DECIMAL(18, 2)) AS nota_media,
       CAST(sum(valor_pago) AS DECIMAL(18, 2)) AS valor_total,
       CAST(n_pedidos > 1 AS INTEGER) AS recorrente,
       if(teve_atraso = 1, 'Teve atraso', 'Sempre no prazo') AS situacao_cliente,
       ['1 pedido', '2 pedidos', '3+ pedidos'][least(n_pedidos, 3)] AS faixa_pedidos,
       if(recorrente = 1, 'Recorrente', 'Único') AS tipo_cliente
FROM fact_orders
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
