-- uses: fact_orders
WITH quarters AS (
    SELECT date_trunc('quarter', purchase_ts) AS start, count(*) AS orders, avg(flag_atraso) AS late_rate,
           avg(review_score) AS avg_score, avg(flag_review_ruim) AS bad_review_rate
    FROM fact_orders
    GROUP BY ALL
)
SELECT year(q.start) || '-T' || quarter(q.start) AS ano_trimestre, q.* EXCLUDE (start),
       p.late_rate AS late_rate_prev_quarter, p.avg_score AS avg_score_prev_quarter,
       q.late_rate - p.late_rate AS late_rate_change, q.avg_score - p.avg_score AS avg_score_change,
       CASE WHEN q.late_rate > 0.12 THEN 'red' WHEN q.late_rate > 0.08 THEN 'amber' ELSE 'green' END AS late_rate_status,
       CASE WHEN q.bad_review_rate > 0.30 THEN 'red' WHEN q.bad_review_rate > 0.25 THEN 'amber'
            WHEN q.bad_review_rate >= 0 THEN 'green' END AS bad_review_status,
       CASE WHEN q.avg_score < 3.8 THEN 'red' WHEN q.avg_score < 4.2 THEN 'amber'
            WHEN q.avg_score <= 5 THEN 'green' END AS score_status
FROM quarters q LEFT JOIN quarters p ON p.start = q.start - INTERVAL 3 MONTH
