-- uses: busiest_state_freights
WITH fenced AS (
    SELECT *, quantile_cont(cents, [0.25, 0.5, 0.75]) OVER (PARTITION BY uf_cliente) AS q,
           cents BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM busiest_state_freights
)
SELECT uf_cliente, count(*) AS n, q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3,
       least(q[1], min(cents) FILTER (inside)) / 100 AS whisker_low,
       greatest(q[3], max(cents) FILTER (inside)) / 100 AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY uf_cliente, q
