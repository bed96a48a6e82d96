WITH counted AS (
    SELECT *, count(payment_type) OVER (PARTITION BY order_id, payment_type) AS uses FROM raw_order_payments
)
SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS valor_pago,
       max(payment_installments) AS max_parcelas,
       first(payment_type ORDER BY uses DESC, payment_type) AS tipo_pagamento
FROM counted
GROUP BY ALL
