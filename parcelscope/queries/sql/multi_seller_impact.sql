-- uses: rounded_groups
SELECT label AS perfil_seller, pedidos, taxa_atraso_pct, lead_time_medio, nota_media
FROM rounded_groups
WHERE visual = 'seller_profile'
ORDER BY label
