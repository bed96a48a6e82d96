-- uses: stage_products
SELECT order_id,
       count(*) OVER whole_order AS qtd_itens,
       count(DISTINCT seller_id) OVER whole_order AS qtd_sellers,
       CAST(sum(CAST(price AS DECIMAL(18, 2))) OVER whole_order AS DECIMAL(18, 2)) AS valor_produtos,
       CAST(sum(CAST(freight_value AS DECIMAL(18, 2))) OVER whole_order AS DECIMAL(18, 2)) AS frete_total,
       ifnull(sum(product_weight_g) OVER whole_order, 0) AS peso_total_g,
       ifnull(categoria_en, 'unknown') AS categoria_principal,
       seller_id AS seller_principal_id
FROM raw_order_items LEFT JOIN stage_products USING (product_id)
WINDOW whole_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price DESC NULLS FIRST, order_item_id) = 1
