-- uses: fact_orders
-- Brazil's 26 states and its federal district: code, name, region and map point.
WITH states (uf, name, region, lat, lng) AS (VALUES
    ('AC', 'Acre', 'Norte', -9.02, -70.81),
    ('AL', 'Alagoas', 'Nordeste', -9.57, -36.55),
    ('AM', 'Amazonas', 'Norte', -3.97, -62.00),
    ('AP', 'Amapá', 'Norte', 1.41, -51.77),
    ('BA', 'Bahia', 'Nordeste', -12.96, -41.70),
    ('CE', 'Ceará', 'Nordeste', -5.20, -39.53),
    ('DF', 'Distrito Federal', 'Centro-Oeste', -15.78, -47.93),
    ('ES', 'Espírito Santo', 'Sudeste', -19.19, -40.34),
    ('GO', 'Goiás', 'Centro-Oeste', -15.98, -49.86),
    ('MA', 'Maranhão', 'Nordeste', -5.42, -45.44),
    ('MG', 'Minas Gerais', 'Sudeste', -18.10, -44.38),
    ('MS', 'Mato Grosso do Sul', 'Centro-Oeste', -20.51, -54.54),
    ('MT', 'Mato Grosso', 'Centro-Oeste', -12.64, -55.42),
    ('PA', 'Pará', 'Norte', -3.79, -52.48),
    ('PB', 'Paraíba', 'Nordeste', -7.28, -36.72),
    ('PE', 'Pernambuco', 'Nordeste', -8.38, -37.86),
    ('PI', 'Piauí', 'Nordeste', -6.60, -42.28),
    ('PR', 'Paraná', 'Sul', -24.89, -51.55),
    ('RJ', 'Rio de Janeiro', 'Sudeste', -22.25, -42.66),
    ('RN', 'Rio Grande do Norte', 'Nordeste', -5.81, -36.59),
    ('RO', 'Rondônia', 'Norte', -10.83, -63.34),
    ('RR', 'Roraima', 'Norte', 1.99, -61.33),
    ('RS', 'Rio Grande do Sul', 'Sul', -30.17, -53.50),
    ('SC', 'Santa Catarina', 'Sul', -27.45, -50.95),
    ('SE', 'Sergipe', 'Nordeste', -10.57, -37.45),
    ('SP', 'São Paulo', 'Sudeste', -22.19, -48.79),
    ('TO', 'Tocantins', 'Norte', -9.46, -48.26)
)
SELECT DISTINCT uf, ifnull(name, uf) AS nome_estado, ifnull(region, 'Outros') AS regiao,
       CAST(lat AS DOUBLE) AS lat, CAST(lng AS DOUBLE) AS lng
FROM (SELECT unnest([uf_cliente, uf_seller]) AS uf FROM fact_orders) LEFT JOIN states USING (uf)
WHERE uf IS NOT NULL
