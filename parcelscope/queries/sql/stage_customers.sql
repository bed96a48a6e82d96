SELECT customer_id, customer_unique_id, CAST(customer_zip_code_prefix AS VARCHAR) AS zip_prefix,
       lower(trim(customer_city, ' ')) AS cidade_cliente, upper(trim(customer_state, ' ')) AS uf_cliente
FROM raw_customers
