-- uses: fact_orders
SELECT make_date(ano_compra, mes_compra, 1) AS mes, if(flag_atraso = 1, 'Atrasado', 'No prazo') AS situacao,
       count(*) AS orders, avg(review_score) AS avg_score, avg(flag_review_ruim) AS bad_review_rate
FROM fact_orders
WHERE review_score IS NOT NULL
GROUP BY ALL
