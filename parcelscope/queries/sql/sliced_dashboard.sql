-- uses: selected_orders=peak_southeast_orders executive_page logistics_page satisfaction_page geography_page customer_value_page
-- Filters on dates and states narrow the orders, but not the customers that they are set against.
WITH base AS (
    SELECT 'cards' AS visual, 'total' AS label, count(*) AS everyone, avg(recorrente) AS returning_share FROM dim_customer
    UNION ALL SELECT 'frequency', faixa_pedidos, count(*), NULL FROM dim_customer GROUP BY faixa_pedidos
    UNION ALL SELECT 'customer_type', tipo_cliente, count(*), NULL FROM dim_customer GROUP BY tipo_cliente
),
customer_figures AS (
    SELECT * FROM customer_value_page WHERE measure IN ('revenue', 'revenue_at_risk', 'avg_score')
    UNION ALL SELECT visual, label, 'customers', everyone FROM base WHERE visual <> 'customer_type'
    UNION ALL SELECT visual, label, 'repurchase_rate', returning_share FROM base WHERE visual = 'cards'
    UNION ALL SELECT visual, label, 'revenue_per_customer', revenue / nullif(everyone, 0)
              FROM base LEFT JOIN order_groups USING (visual, label) WHERE visual <> 'frequency'
)
SELECT 'executive' AS page, * FROM executive_page
UNION ALL SELECT 'logistics', * FROM logistics_page
UNION ALL SELECT 'satisfaction', * EXCLUDE (colour) FROM satisfaction_page
UNION ALL SELECT 'geography', * FROM geography_page
UNION ALL SELECT 'customer_value', * FROM customer_figures
