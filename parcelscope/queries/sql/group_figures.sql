-- uses: order_groups
SELECT visual, label, measure, value
FROM (SELECT visual, label, CAST(COLUMNS(* EXCLUDE (visual, label)) AS DOUBLE) FROM order_groups)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (visual, label))))
