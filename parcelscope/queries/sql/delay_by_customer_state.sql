-- uses: rounded_groups
SELECT label AS uf_cliente, pedidos, taxa_atraso_pct, lead_time_medio AS lead_time_medio_dias
FROM rounded_groups
WHERE visual = 'customer_state'
ORDER BY taxa_atraso_pct DESC, label NULLS LAST
