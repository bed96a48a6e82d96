-- uses: order_groups
SELECT field, label AS value, orders
FROM order_groups
JOIN (VALUES ('customer_state', 'uf_cliente'), ('seller_state', 'uf_seller'), ('category', 'categoria_principal'),
             ('payment_type', 'tipo_pagamento'), ('quarter', 'ano_trimestre'),
             ('delivery_status', 'situacao_entrega'), ('customer_type', 'tipo_cliente')) slicers (visual, field)
USING (visual)
