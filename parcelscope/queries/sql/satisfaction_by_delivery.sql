-- uses: rounded_groups
SELECT label AS situacao, reviews AS pedidos, nota_media, taxa_review_ruim_pct
FROM rounded_groups JOIN order_groups USING (visual, label)
WHERE visual = 'delivery_status' AND reviews > 0
ORDER BY label
