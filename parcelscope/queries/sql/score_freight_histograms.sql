-- uses: fact_orders
WITH observed AS (
    SELECT unnest(['review_score', 'frete_total']) AS variable, unnest([5, 50]) AS k,
           unnest([CAST(review_score AS DECIMAL(18, 2)), frete_total]) AS value
    FROM fact_orders
),
spans AS (
    SELECT variable, k, if(min(value) = max(value), 0.5, 0) AS slack, min(value) - slack AS low,
           max(value) + slack - low AS width
    FROM observed
    WHERE value IS NOT NULL
    GROUP BY variable, k
),
bins AS (SELECT *, CAST(unnest(range(1, k + 1)) AS INTEGER) AS bin FROM spans)
SELECT b.variable, bin, low + width * (bin - 1) / b.k AS lower_edge, low + width * bin / b.k AS upper_edge,
       count(value) AS orders
FROM bins b
LEFT JOIN observed o ON o.variable = b.variable AND b.k * (value - low) >= width * (bin - 1)
                    AND (b.k * (value - low) < width * bin OR bin = b.k)
GROUP BY b.variable, b.k, bin, low, width
