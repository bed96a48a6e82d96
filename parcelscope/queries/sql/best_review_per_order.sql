SELECT order_id, max(review_score) AS review_score FROM raw_order_reviews GROUP BY ALL
