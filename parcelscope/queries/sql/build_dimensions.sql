-- uses: dim_geography dim_category dim_payment dim_customer
SELECT 'rows' AS section, 'dim_geografia' AS label, CAST(count(*) AS DOUBLE) AS value FROM dim_geography
UNION ALL SELECT 'rows', 'dim_categoria', count(*) FROM dim_category
UNION ALL SELECT 'rows', 'dim_pagamento', count(*) FROM dim_payment
UNION ALL SELECT 'rows', 'dim_cliente', count(*) FROM dim_customer
UNION ALL SELECT 'segments', segmento, count(*) FROM dim_category GROUP BY segmento
UNION ALL SELECT 'customers', 'all', count(*) FROM dim_customer
UNION ALL SELECT 'customers', 'repeat', count(*) FROM dim_customer WHERE recorrente = 1
UNION ALL SELECT 'customers', 'repeat_pct', round(CAST(avg(100 * recorrente) AS DECIMAL(30, 10)), 1) FROM dim_customer
