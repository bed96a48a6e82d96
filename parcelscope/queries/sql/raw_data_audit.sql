-- uses: raw_cells
SELECT table_name, column_name, count(whole_row) AS n_rows,
       CAST(count(*) OVER (PARTITION BY table_name) AS INTEGER) AS n_columns,
       n_rows - count(value) AS n_null,
       CAST(round(CAST(100 * n_null / nullif(n_rows, 0) AS DECIMAL(30, 10)), 2) AS DOUBLE) AS null_pct,
       (null_pct > 0) IS TRUE AS has_nulls, n_rows - count(DISTINCT whole_row) AS duplicate_rows
FROM raw_cells
GROUP BY table_name, column_name
