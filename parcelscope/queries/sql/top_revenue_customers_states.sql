-- uses: fact_orders
WITH memberships AS (
    SELECT *, unnest(['customer', 'state']) AS level, unnest([customer_unique_id, uf_cliente]) AS member
    FROM fact_orders
),
members AS (
    SELECT level, member, count(*) AS orders, CAST(sum(valor_pago) AS DECIMAL(18, 2)) AS revenue,
           CAST(sum(valor_pago) FILTER (flag_atraso = 1) AS DECIMAL(18, 2)) AS revenue_at_risk
    FROM memberships
    WHERE member IS NOT NULL
    GROUP BY ALL
),
candidates AS (
    SELECT *, unnest(['revenue', 'revenue_at_risk']) AS ranked_by, unnest([revenue, revenue_at_risk]) AS amount
    FROM members
)
SELECT level, ranked_by,
       CAST(row_number() OVER (PARTITION BY level, ranked_by ORDER BY amount DESC, member) AS INTEGER) AS position,
       member, orders, revenue, revenue_at_risk
FROM candidates
WHERE amount IS NOT NULL
QUALIFY position <= 10
