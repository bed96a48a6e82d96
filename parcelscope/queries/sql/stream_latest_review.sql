SELECT order_id, review_id, review_score,
       CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS review_ts,
       CAST(review_score <= 3 AS INTEGER) AS flag_review_ruim
FROM raw_order_reviews
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_ts DESC NULLS FIRST, review_id) = 1
