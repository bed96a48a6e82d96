-- uses: rounded_groups
SELECT list_position(['Dom', 'Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sáb'], label) - 1 || '-' || label AS dia_semana,
       pedidos, taxa_atraso_pct
FROM rounded_groups
WHERE visual = 'weekday'
ORDER BY dia_semana
