-- uses: fact_orders
WITH pairs AS (
    SELECT tipo_pagamento, flag_review_ruim, order_id FROM fact_orders
    WHERE tipo_pagamento IS NOT NULL AND flag_review_ruim IS NOT NULL
),
grid AS (
    SELECT tipo_pagamento, unnest((SELECT list(DISTINCT flag_review_ruim) FROM pairs)) AS flag_review_ruim
    FROM (SELECT DISTINCT tipo_pagamento FROM pairs)
),
cells AS (
    SELECT tipo_pagamento, flag_review_ruim, count(order_id) AS observed
    FROM grid LEFT JOIN pairs USING (tipo_pagamento, flag_review_ruim)
    GROUP BY ALL
)
SELECT *, sum(observed) OVER of_type * sum(observed) OVER of_flag / sum(observed) OVER () AS expected,
       sum(observed * flag_review_ruim) OVER of_type / sum(observed) OVER of_type AS bad_review_rate
FROM cells
WINDOW of_type AS (PARTITION BY tipo_pagamento), of_flag AS (PARTITION BY flag_review_ruim)
