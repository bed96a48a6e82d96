-- uses: fact_orders
WITH orders AS (
    SELECT customer_unique_id AS person, valor_pago, date_trunc('month', purchase_ts) AS month,
           row_number() OVER own AS nth, date_trunc('month', first(purchase_ts) OVER own) AS start,
           if(first(flag_atraso) OVER own = 1, 'Atrasado', 'No prazo') AS first_delivery
    FROM fact_orders
    WINDOW own AS (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id)
),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS now FROM orders)
SELECT strftime(start, '%Y-%m') AS cohort, first_delivery, date_diff('month', start, now)::INT AS months_since,
       count(*) FILTER (nth = 1) AS customers,
       count(DISTINCT person) FILTER (month = now) AS active_customers,
       count(*) FILTER (nth = 2 AND month <= now) AS repeat_customers,
       active_customers / customers AS retention_rate, repeat_customers / customers AS repurchase_rate,
       count(*) FILTER (month = now) AS orders,
       (sum(valor_pago) FILTER (month = now))::DECIMAL(18, 2) AS revenue
FROM orders JOIN months ON now >= start
GROUP BY start, first_delivery, now
