-- uses: fact_orders
WITH days AS (
    SELECT CAST(unnest(generate_series(min(CAST(purchase_ts AS DATE)), max(CAST(purchase_ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS data
    FROM fact_orders
)
SELECT data, CAST(year(data) AS INTEGER) AS ano, CAST(quarter(data) AS INTEGER) AS trimestre,
       CAST(month(data) AS INTEGER) AS mes,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][mes] AS nome_mes,
       CAST(weekofyear(data) AS INTEGER) AS semana_ano, CAST(dayofweek(data) AS INTEGER) AS dia_semana,
       ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][dia_semana + 1] AS nome_dia_semana,
       CAST(day(data) AS INTEGER) AS dia, isodow(data) > 5 AS fim_de_semana,
       strftime(data, '%Y-%m') AS ano_mes, ano * 100 + mes AS ano_mes_ord,
       ano || '-T' || trimestre AS ano_trimestre, ano * 10 + trimestre AS ano_trimestre_ord
FROM days
