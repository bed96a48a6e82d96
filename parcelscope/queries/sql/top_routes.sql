-- uses: rounded_groups
SELECT uf_seller, uf_cliente, if(uf_cliente IS NULL, NULL, label) AS rota,
       pedidos, taxa_atraso_pct, lead_time_medio, frete_medio
FROM rounded_groups JOIN (SELECT DISTINCT uf_seller, uf_cliente, rota AS label FROM labelled_orders) USING (label)
WHERE visual = 'route' AND uf_seller IS NOT NULL AND pedidos > 300
ORDER BY pedidos DESC, uf_seller, uf_cliente NULLS LAST
LIMIT 10
