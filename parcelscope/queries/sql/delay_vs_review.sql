-- uses: whole_day_delay best_review_per_order
WITH scored AS (
    SELECT flag_atraso, review_score AS score,
           quantile_cont(review_score, [0.25, 0.5, 0.75]) OVER (PARTITION BY flag_atraso) AS q,
           score BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM whole_day_delay JOIN best_review_per_order USING (order_id)
    WHERE review_score IS NOT NULL
)
SELECT flag_atraso, count(*) AS n, round_even(100 * sum(score) / n, 0) / 100 AS mean_score,
       round_even(1000 * count(*) FILTER (score <= 3) / n, 0) / 10 AS bad_review_pct,
       q[1] AS q1, q[2] AS median, q[3] AS q3,
       least(q1, min(score) FILTER (inside)) AS whisker_low, greatest(q3, max(score) FILTER (inside)) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM scored
GROUP BY flag_atraso, q
