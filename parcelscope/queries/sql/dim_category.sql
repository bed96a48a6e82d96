-- uses: fact_orders
-- The business segments in order of priority, each with its keywords.
SELECT categoria_principal,
       CASE
           WHEN regexp_matches(name, 'furniture|bed_bath|home|house|kitchen|garden|office_furn|moveis|decor|construction_tools_garden')
               THEN 'Casa & Móveis'
           WHEN regexp_matches(name, 'electronics|computer|telephony|tablet|pc|audio|tv|console|games|informatica|tech')
               THEN 'Eletrônicos & Tech'
           WHEN regexp_matches(name, 'fashion|health_beauty|perfum|watches|luggage|shoes|bags')
               THEN 'Moda & Beleza'
           WHEN regexp_matches(name, 'sports|leisure|toys|books|cds|music|art|cine|party')
               THEN 'Lazer & Cultura'
           WHEN regexp_matches(name, 'food|drink')
               THEN 'Alimentos & Bebidas'
           WHEN regexp_matches(name, 'baby|diaper')
               THEN 'Bebês & Infantil'
           WHEN regexp_matches(name, 'construction|tools|industry|industria')
               THEN 'Ferramentas & Construção'
           ELSE 'Outros'
       END AS segmento
FROM (SELECT DISTINCT categoria_principal, lower(categoria_principal) AS name FROM fact_orders)
WHERE name IS NOT NULL
