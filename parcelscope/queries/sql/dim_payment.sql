-- uses: fact_orders
SELECT DISTINCT tipo_pagamento,
       CASE tipo_pagamento WHEN 'credit_card' THEN 'Cartão de crédito' WHEN 'boleto' THEN 'Boleto'
                           WHEN 'voucher' THEN 'Voucher' WHEN 'debit_card' THEN 'Cartão de débito'
                           WHEN 'not_defined' THEN 'Não definido' ELSE tipo_pagamento END AS descricao
FROM fact_orders
WHERE tipo_pagamento IS NOT NULL
