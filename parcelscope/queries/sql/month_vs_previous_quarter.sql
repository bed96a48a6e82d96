-- uses: fact_orders
WITH months AS (
    SELECT uf_cliente, date_trunc('month', purchase_ts) AS start, count(*) AS orders,
           avg(flag_atraso) AS late_rate, avg(review_score) AS avg_score
    FROM fact_orders
    GROUP BY ALL
)
SELECT m.uf_cliente, strftime(m.start, '%Y-%m') AS ano_mes, m.orders, m.late_rate, m.avg_score,
       p.late_rate AS late_rate_prev_quarter, p.avg_score AS avg_score_prev_quarter,
       m.late_rate - p.late_rate AS late_rate_change, m.avg_score - p.avg_score AS avg_score_change,
       CASE WHEN m.late_rate > 0.12 THEN 'red' WHEN m.late_rate > 0.08 THEN 'amber' ELSE 'green' END AS late_rate_status
FROM months m
LEFT JOIN months p ON p.start = m.start - INTERVAL 3 MONTH AND p.uf_cliente IS NOT DISTINCT FROM m.uf_cliente
WHERE year(m.start) = 2018
