-- uses: fact_orders
WITH banded AS (
    SELECT *, 7 - len([bound FOR bound IN [-15, -7, -1, 0, 7, 15] IF atraso_dias <= bound]) AS band
    FROM fact_orders
    WHERE review_score IS NOT NULL
)
SELECT ['1. Muito adiantado (> 15d antes)', '2. Adiantado (8-15d antes)', '3. Levemente adiantado (2-7d antes)',
        '4. No prazo (0-1d antes)', '5. Atrasado até 7 dias', '6. Atrasado 8-15 dias',
        '7. Muito atrasado (> 15 dias)'][band] AS faixa_atraso,
       count(*) AS pedidos,
       CAST(round(CAST(avg(review_score) AS DECIMAL(30, 10)), 2) AS DOUBLE) AS nota_media,
       CAST(round(CAST(avg(100 * flag_review_ruim) AS DECIMAL(30, 10)), 2) AS DOUBLE) AS taxa_review_ruim_pct
FROM banded
GROUP BY band
ORDER BY band
