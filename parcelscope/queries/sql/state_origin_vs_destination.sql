-- uses: order_groups
SELECT label AS uf, regiao,
       ifnull(max(orders) FILTER (visual = 'customer_state'), 0) AS orders,
       max(late_rate) FILTER (visual = 'customer_state') AS late_rate,
       max(avg_lead_time) FILTER (visual = 'customer_state') AS avg_lead_time,
       ifnull(max(orders) FILTER (visual = 'seller_state'), 0) AS origin_orders,
       max(late_rate) FILTER (visual = 'seller_state') AS origin_late_rate,
       max(avg_lead_time) FILTER (visual = 'seller_state') AS origin_lead_time
FROM order_groups LEFT JOIN dim_geography g ON g.uf = label
WHERE visual IN ('customer_state', 'seller_state')
GROUP BY label, regiao
