-- uses: order_groups
SELECT label AS segmento, orders, CAST(revenue AS DECIMAL(18, 2)) AS revenue,
       CAST(revenue_at_risk AS DECIMAL(18, 2)) AS revenue_at_risk,
       revenue_at_risk / nullif(revenue, 0) AS revenue_at_risk_rate
FROM order_groups
WHERE visual = 'segment'
