-- uses: labelled_orders
SELECT * FROM labelled_orders
WHERE data_compra BETWEEN '2017-11-15' AND '2018-03-31' AND uf_cliente IN ('SP', 'RJ', 'MG')
