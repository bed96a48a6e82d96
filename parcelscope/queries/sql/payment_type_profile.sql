-- uses: rounded_groups
SELECT label AS tipo_pagamento, pedidos, ticket_medio, parcelas_media, taxa_atraso_pct, taxa_review_ruim_pct
FROM rounded_groups
WHERE visual = 'payment_type' AND label IS NOT NULL
ORDER BY pedidos DESC, label
