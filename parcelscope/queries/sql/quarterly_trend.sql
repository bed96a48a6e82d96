-- uses: rounded_groups
SELECT make_date(CAST(label[:4] AS INTEGER), 3 * CAST(label[-1] AS INTEGER) - 2, 1) AS trimestre,
       pedidos, taxa_atraso_pct, nota_media, lead_time_medio, ticket_medio
FROM rounded_groups
WHERE visual = 'quarter'
ORDER BY label
