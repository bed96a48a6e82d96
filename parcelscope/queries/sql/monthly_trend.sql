-- uses: rounded_groups
SELECT CAST(label || '-01' AS DATE) AS mes, pedidos, ticket_medio, frete_medio,
       lead_time_medio AS lead_time_medio_dias, taxa_atraso_pct
FROM rounded_groups
WHERE visual = 'month'
ORDER BY label
