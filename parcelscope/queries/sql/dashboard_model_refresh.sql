-- uses: labelled_orders
SELECT order_id, data_compra, ano_mes, ano_trimestre, fim_de_semana, regiao_cliente, regiao_seller,
       segmento, descricao, situacao_cliente, faixa_pedidos, tipo_cliente
FROM labelled_orders
