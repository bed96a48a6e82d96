-- uses: mart_customer_satisfaction dim_date fact_quality_gate
WITH published (table_name, day, late, paid) AS (
    SELECT 'fact_orders', CAST(purchase_ts AS DATE), flag_atraso, valor_pago FROM fact_orders
    UNION ALL SELECT 'dim_date', data, NULL, NULL FROM dim_date
    UNION ALL SELECT 'mart_logistics', purchase_date, flag_atraso, valor_pago FROM mart_logistics
    UNION ALL SELECT 'mart_customer_satisfaction', purchase_date, flag_atraso, valor_pago FROM mart_customer_satisfaction
    UNION ALL SELECT unnest(['fact_orders', 'dim_date', 'mart_logistics', 'mart_customer_satisfaction']), NULL, NULL, NULL
)
SELECT table_name, count(day) AS n_rows, min(day) AS first_date, max(day) AS last_date,
       CAST(sum(late) AS BIGINT) AS n_late, CAST(sum(paid) AS DECIMAL(18, 2)) AS valor_pago,
       (SELECT bool_and(passed) FROM fact_quality_gate WHERE scope = 'all') AS checks_passed
FROM published
GROUP BY table_name
