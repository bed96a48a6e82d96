-- uses: stage_orders stage_reviews stage_geolocation stage_customers stage_sellers stage_products
WITH wide AS (
    SELECT 'orders' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM stage_orders
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM stage_reviews
    UNION ALL BY NAME
    SELECT 'geolocation' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM stage_geolocation
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM stage_customers
    UNION ALL BY NAME
    SELECT 'sellers' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM stage_sellers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM stage_products
)
SELECT table_name, column_name, n_rows, n_rows - filled AS n_null
FROM wide UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
