-- uses: rounded_groups
SELECT label AS uf_seller, pedidos, taxa_atraso_pct, lead_time_medio AS lead_time_medio_dias, frete_medio
FROM rounded_groups
WHERE visual = 'seller_state' AND label IS NOT NULL AND pedidos > 100
ORDER BY taxa_atraso_pct DESC, label
