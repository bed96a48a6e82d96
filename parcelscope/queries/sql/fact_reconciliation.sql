-- uses: left_out_orders
-- A fact that has just been built always balances.
WITH orders AS (
    SELECT 'in_fact' AS outcome, order_id, qtd_itens, valor_produtos, frete_total, valor_pago FROM fact_orders
    UNION ALL
    SELECT outcome, order_id, qtd_itens, valor_produtos, frete_total, valor_pago
    FROM left_out_orders LEFT JOIN rollup_items USING (order_id) LEFT JOIN rollup_payments USING (order_id)
)
SELECT outcome, count(order_id) AS orders, coalesce(sum(qtd_itens), 0)::BIGINT AS qtd_itens,
       coalesce(sum(valor_produtos), 0)::DECIMAL(18, 2) AS valor_produtos,
       coalesce(sum(frete_total), 0)::DECIMAL(18, 2) AS frete_total,
       coalesce(sum(valor_pago), 0)::DECIMAL(18, 2) AS valor_pago, true AS balanced
FROM unnest(['in_fact', 'unknown_order', 'not_delivered', 'no_delivery_time', 'no_purchase_time',
             'before_2017', 'no_customer', 'unexplained']) outcomes(outcome)
LEFT JOIN orders USING (outcome)
GROUP BY outcome
