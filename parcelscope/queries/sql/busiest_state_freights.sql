-- uses: fact_orders
SELECT uf_cliente, CAST(100 * frete_total AS BIGINT) AS cents
FROM fact_orders
WHERE frete_total IS NOT NULL AND uf_cliente IN (
    SELECT uf_cliente FROM fact_orders WHERE uf_cliente IS NOT NULL
    GROUP BY uf_cliente ORDER BY count(*) DESC, uf_cliente LIMIT 5
)
