-- uses: fact_orders
WITH months AS (SELECT *, strftime(purchase_ts, '%Y-%m') AS month FROM fact_orders),
scopes AS (
    SELECT ifnull(month, 'all') AS scope, count(*) AS n_rows,
           count(*) - count(DISTINCT order_id) AS unique_order_id,
           count(*) - count(order_id) AS order_id_not_null,
           count(*) FILTER (flag_atraso NOT IN (0, 1)) AS late_flag_domain,
           count(*) FILTER ((lead_time_dias >= 0) IS NOT TRUE) AS lead_time_non_negative
    FROM months
    GROUP BY ROLLUP (month)
)
SELECT scope, check_name, n_rows, n_bad,
       CASE check_name WHEN 'lead_time_non_negative' THEN n_rows > 0 AND 100 * n_bad <= n_rows
                       WHEN 'late_flag_domain' THEN n_rows > 0 AND n_bad = 0
                       ELSE n_bad = 0 END AS passed
FROM scopes
UNPIVOT (n_bad FOR check_name IN (unique_order_id, order_id_not_null, late_flag_domain, lead_time_non_negative))
