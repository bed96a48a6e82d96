-- uses: order_reporting_attributes dim_date dim_category dim_payment dim_customer
SELECT f.*, a.* EXCLUDE (order_id), ano_mes, ano_trimestre, fim_de_semana,
       destination.regiao AS regiao_cliente, origin.regiao AS regiao_seller,
       segmento, descricao, situacao_cliente, faixa_pedidos, tipo_cliente
FROM fact_orders f
JOIN order_reporting_attributes a USING (order_id)
LEFT JOIN dim_date ON data = data_compra
LEFT JOIN dim_geography destination ON destination.uf = uf_cliente
LEFT JOIN dim_geography origin ON origin.uf = uf_seller
LEFT JOIN dim_category USING (categoria_principal)
LEFT JOIN dim_payment USING (tipo_pagamento)
LEFT JOIN dim_customer USING (customer_unique_id)
