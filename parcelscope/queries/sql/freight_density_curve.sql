-- uses: fact_orders
WITH freights AS (SELECT CAST(frete_total AS DOUBLE) AS v FROM fact_orders WHERE frete_total IS NOT NULL),
shape AS (
    SELECT min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS h FROM freights HAVING high > low
),
points AS (SELECT *, CAST(unnest(range(1, 201)) AS INTEGER) AS point FROM shape),
grid AS (SELECT point, h, low + (high - low) * (point - 1) / 199 AS x FROM points),
curve AS (
    SELECT point, x, (SELECT avg(exp(-pow((x - v) / h, 2) / 2)) FROM freights) / (h * sqrt(2 * pi())) AS height
    FROM grid
)
SELECT point, x, if(height < 1e-12, 0, height) AS density FROM curve
