-- uses: order_groups
-- Going through ten decimal places keeps float noise from deciding a tie.
SELECT visual, label, orders AS pedidos,
       CAST(round(CAST(100 * late_rate AS DECIMAL(30, 10)), 2) AS DOUBLE) AS taxa_atraso_pct,
       CAST(round(CAST(100 * bad_review_rate AS DECIMAL(30, 10)), 2) AS DOUBLE) AS taxa_review_ruim_pct,
       CAST(round(CAST(avg_score AS DECIMAL(30, 10)), 2) AS DOUBLE) AS nota_media,
       CAST(round(CAST(avg_lead_time AS DECIMAL(30, 10)), 1) AS DOUBLE) AS lead_time_medio,
       CAST(round(CAST(avg_ticket AS DECIMAL(30, 10)), 2) AS DOUBLE) AS ticket_medio,
       CAST(round(CAST(avg_freight AS DECIMAL(30, 10)), 2) AS DOUBLE) AS frete_medio,
       CAST(round(CAST(avg_items AS DECIMAL(30, 10)), 2) AS DOUBLE) AS itens_medio,
       CAST(round(CAST(avg_weight AS DECIMAL(30, 10)), 0) AS DOUBLE) AS peso_medio_g,
       CAST(round(CAST(avg_installments AS DECIMAL(30, 10)), 1) AS DOUBLE) AS parcelas_media
FROM order_groups
