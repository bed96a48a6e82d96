-- uses: dim_geography
WITH banded AS (
    SELECT *, 1 + len([bound FOR bound IN [-15, -7, -1, 0, 7, 15] IF ifnull(atraso_dias, 0) > bound]) AS band
    FROM fact_orders
)
SELECT order_id, CAST(purchase_ts AS DATE) AS data_compra,
       if(flag_atraso = 1, 'Atrasado', 'No prazo') AS situacao_entrega,
       ['Muito adiantado (>15d)', 'Adiantado (8-15d)', 'Levemente adiantado (2-7d)', 'No prazo (0-1d)',
        'Atrasado até 7 dias', 'Atrasado 8-15 dias', 'Muito atrasado (>15d)'][band] AS faixa_atraso,
       CAST(band AS INTEGER) AS faixa_atraso_ord,
       CASE qtd_sellers WHEN 1 THEN '1 seller' WHEN 2 THEN '2 sellers' ELSE '3+ sellers' END AS perfil_seller,
       ['Dom', 'Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sáb'][dia_semana_compra + 1] AS dia_semana_nome,
       concat(uf_seller, ' → ', uf_cliente) AS rota, nome_estado AS uf_cliente_nome
FROM banded LEFT JOIN dim_geography ON uf = uf_cliente
