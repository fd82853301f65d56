-- uses: input_cells
SELECT table_name, column_name,
       CASE WHEN column_name IN ('price', 'discount') THEN 'decimal(14,4)'
            WHEN column_name = 'quantity' OR suffix(column_name, '_id') THEN 'bigint'
            ELSE 'string' END AS data_type,
       count(*) - count(cell) AS null_count,
       round_even((100 * null_count / count(*))::DECIMAL(18, 12), 2)::DOUBLE AS null_pct
FROM input_cells GROUP BY table_name, column_name
