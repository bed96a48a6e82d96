-- uses: whole_day_delay best_review_per_order
SELECT flag_atraso, review_score, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY flag_atraso) AS share
FROM whole_day_delay JOIN best_review_per_order USING (order_id)
WHERE review_score IS NOT NULL
GROUP BY flag_atraso, review_score
