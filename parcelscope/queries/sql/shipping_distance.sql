-- uses: delivery_outcomes rollup_items stage_geolocation
-- The arc follows from the straight line between both points on the unit sphere.
WITH points AS (
    SELECT zip_prefix,
           [cos(radians(lat)) * cos(radians(lng)), cos(radians(lat)) * sin(radians(lng)), sin(radians(lat))] AS xyz
    FROM stage_geolocation
    WHERE lat IS NOT NULL AND lng IS NOT NULL
)
SELECT order_id, customer_zip_code_prefix AS customer_zip_prefix, seller_zip_code_prefix AS seller_zip_prefix,
       CAST(2 * 6371 * asin(list_distance(home.xyz, shop.xyz) / 2) AS DECIMAL(18, 2)) AS distancia_km
FROM delivery_outcomes
JOIN raw_orders USING (order_id)
JOIN raw_customers USING (customer_id)
LEFT JOIN rollup_items USING (order_id)
LEFT JOIN raw_sellers ON seller_id = seller_principal_id
LEFT JOIN points home ON home.zip_prefix = customer_zip_code_prefix
LEFT JOIN points shop ON shop.zip_prefix = seller_zip_code_prefix
