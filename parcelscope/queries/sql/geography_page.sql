-- uses: group_figures
SELECT * FROM group_figures
WHERE visual = 'state_map'
      AND measure IN ('late_rate', 'orders', 'avg_lead_time', 'avg_delay', 'avg_freight', 'avg_distance')
   OR visual = 'route' AND measure IN ('orders', 'late_rate')
   OR visual IN ('customer_state', 'seller_state') AND measure = 'late_rate'
UNION ALL
SELECT 'region', label, unnest(['late_rate', 'origin_late_rate']),
       unnest([max(late_rate) FILTER (visual = 'region'), max(late_rate) FILTER (visual = 'origin_region')])
FROM order_groups
WHERE visual IN ('region', 'origin_region')
GROUP BY label
