-- Every value of the nine raw tables as text, with its row as text and whether its column holds text.
-- An empty table gives one row per column, without a row text.
WITH wide AS (
    SELECT 'raw_orders' AS table_name, whole_row, [typeof(COLUMNS(* EXCLUDE whole_row)), CAST(COLUMNS(* EXCLUDE whole_row) AS VARCHAR)]
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, to_json(t) AS whole_row FROM raw_orders t) r ON true)
    UNION ALL BY NAME
    SELECT 'raw_order_items' AS table_name, whole_row, [typeof(COLUMNS(* EXCLUDE whole_row)), CAST(COLUMNS(* EXCLUDE whole_row) AS VARCHAR)]
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, to_json(t) AS whole_row FROM raw_order_items t) r ON true)
    UNION ALL BY NAME
    SELECT 'raw_order_payments' AS table_name, whole_row, [typeof(COLUMNS(* EXCLUDE whole_row)), CAST(COLUMNS(* EXCLUDE whole_row) AS VARCHAR)]
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, to_json(t) AS whole_row FROM raw_order_payments t) r ON true)
    UNION ALL BY NAME
    SELECT 'raw_order_reviews' AS table_name, whole_row, [typeof(COLUMNS(* EXCLUDE whole_row)), CAST(COLUMNS(* EXCLUDE whole_row) AS VARCHAR)]
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, to_json(t) AS whole_row FROM raw_order_reviews t) r ON true)
    UNION ALL BY NAME
    SELECT 'raw_customers' AS table_name, whole_row, [typeof(COLUMNS(* EXCLUDE whole_row)), CAST(COLUMNS(* EXCLUDE whole_row) AS VARCHAR)]
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, to_json(t) AS whole_row FROM raw_customers t) r ON true)
    UNION ALL BY NAME
    SELECT 'raw_sellers' AS table_name, whole_row, [typeof(COLUMNS(* EXCLUDE whole_row)), CAST(COLUMNS(* EXCLUDE whole_row) AS VARCHAR)]
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, to_json(t) AS whole_row FROM raw_sellers t) r ON true)
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, whole_row, [typeof(COLUMNS(* EXCLUDE whole_row)), CAST(COLUMNS(* EXCLUDE whole_row) AS VARCHAR)]
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, to_json(t) AS whole_row FROM raw_products t) r ON true)
    UNION ALL BY NAME
    SELECT 'raw_geolocation' AS table_name, whole_row, [typeof(COLUMNS(* EXCLUDE whole_row)), CAST(COLUMNS(* EXCLUDE whole_row) AS VARCHAR)]
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, to_json(t) AS whole_row FROM raw_geolocation t) r ON true)
    UNION ALL BY NAME
    SELECT 'raw_category_translation' AS table_name, whole_row, [typeof(COLUMNS(* EXCLUDE whole_row)), CAST(COLUMNS(* EXCLUDE whole_row) AS VARCHAR)]
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, to_json(t) AS whole_row FROM raw_category_translation t) r ON true)
)
SELECT table_name, column_name, whole_row, cell[1] = 'VARCHAR' AS is_text, cell[2] AS value
FROM wide UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, whole_row))))
