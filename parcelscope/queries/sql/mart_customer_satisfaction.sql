-- uses: mart_logistics
SELECT m.* EXCLUDE (ano_compra, qtd_sellers), review_score, flag_review_ruim
FROM mart_logistics m JOIN fact_orders USING (order_id)
WHERE review_score IS NOT NULL
