-- uses: rounded_groups
SELECT label AS categoria_principal, pedidos, taxa_atraso_pct, lead_time_medio, frete_medio, nota_media
FROM rounded_groups
WHERE visual = 'category' AND pedidos > 200
ORDER BY taxa_atraso_pct DESC, label NULLS LAST
LIMIT 15
