-- uses: stage_orders
SELECT grain, period, count(*) AS orders, count(*) / sum(count(*)) OVER (PARTITION BY grain) AS share
FROM (
    SELECT unnest(['year', 'month']) AS grain,
           unnest([strftime(purchase_ts, '%Y'), strftime(purchase_ts, '%Y-%m')]) AS period
    FROM stage_orders
    WHERE purchase_ts IS NOT NULL
)
GROUP BY grain, period
