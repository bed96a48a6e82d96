SELECT seller_id, CAST(seller_zip_code_prefix AS VARCHAR) AS zip_prefix,
       lower(trim(seller_city, ' ')) AS cidade_seller, upper(trim(seller_state, ' ')) AS uf_seller
FROM raw_sellers
