-- uses: fact_orders stage_orders
WITH stages AS (
    SELECT strftime(o.purchase_ts, '%Y-%m') AS ano_mes, if(flag_atraso = 1, 'Atrasado', 'No prazo') AS situacao_entrega,
           o.purchase_ts <= approved_ts AND approved_ts <= carrier_ts AND carrier_ts <= o.delivered_ts AS timed,
           epoch(o.delivered_ts) - epoch(o.purchase_ts) AS whole,
           unnest(['approval', 'handling', 'transit']) AS stage,
           unnest([epoch(approved_ts) - epoch(o.purchase_ts), epoch(carrier_ts) - epoch(approved_ts),
                   epoch(o.delivered_ts) - epoch(carrier_ts)]) AS seconds
    FROM fact_orders JOIN stage_orders o USING (order_id)
)
SELECT ano_mes, situacao_entrega, stage, count(*) AS orders, count(*) FILTER (timed) AS timed_orders,
       avg(seconds) FILTER (timed) / 86400 AS avg_days, median(seconds) FILTER (timed) / 86400 AS median_days,
       sum(seconds) FILTER (timed) / nullif(sum(whole) FILTER (timed), 0) AS share
FROM stages
GROUP BY ALL
