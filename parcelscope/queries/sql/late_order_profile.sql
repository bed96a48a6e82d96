-- uses: rounded_groups
SELECT label AS grupo, pedidos, ticket_medio, frete_medio, itens_medio, peso_medio_g, parcelas_media, lead_time_medio
FROM rounded_groups
WHERE visual = 'delivery_status'
ORDER BY label DESC
