SELECT order_id,
       CAST(sum(CAST(payment_value AS DECIMAL(18, 2))) OVER (PARTITION BY order_id) AS DECIMAL(18, 2)) AS valor_pago,
       payment_installments AS max_parcelas, payment_type AS tipo_pagamento
FROM raw_order_payments
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC NULLS FIRST, payment_sequential) = 1
