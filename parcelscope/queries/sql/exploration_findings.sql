-- uses: whole_day_delay
WITH figures AS (
    SELECT (SELECT count(*) FROM raw_orders) AS orders,
           (SELECT count(*) FROM raw_orders WHERE order_status = 'delivered') AS delivered,
           (SELECT count(*) FROM raw_orders r JOIN stage_orders USING (order_id)
            WHERE r.order_status = 'delivered' AND delivered_ts IS NULL) AS delivered_without_date,
           (SELECT count(*) FROM whole_day_delay) AS dated_deliveries,
           (SELECT count(*) FROM whole_day_delay WHERE flag_atraso = 1) AS late,
           (SELECT count(*) FROM whole_day_delay WHERE flag_atraso = 0) AS on_time,
           (SELECT 100 * avg(flag_atraso) FROM whole_day_delay) AS late_pct,
           (SELECT count(*) FROM raw_orders LEFT JOIN raw_customers USING (customer_id)) AS orders_with_customers,
           (SELECT count(*) FROM raw_order_reviews) AS review_rows,
           (SELECT count(DISTINCT order_id) FROM raw_order_reviews) AS reviewed_orders,
           (SELECT count(*) - count(DISTINCT order_id) FROM raw_order_reviews) AS surplus_reviews,
           (SELECT count(*) FROM raw_order_reviews WHERE review_score <= 3) AS bad_reviews,
           (SELECT avg(if(review_score <= 3, 100, 0)) FROM raw_order_reviews) AS bad_review_pct,
           (SELECT count(*) FROM raw_geolocation) AS geo_rows,
           (SELECT count(DISTINCT geolocation_zip_code_prefix) FROM raw_geolocation) AS geo_prefixes,
           (SELECT count(*) - count(DISTINCT geolocation_zip_code_prefix) FROM raw_geolocation) AS surplus_geo_rows
)
SELECT finding, value
FROM (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM figures) UNPIVOT INCLUDE NULLS (value FOR finding IN (COLUMNS(*)))
