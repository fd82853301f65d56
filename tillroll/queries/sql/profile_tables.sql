-- uses: input_cells
WITH sizes (table_name, total_rows, distinct_rows) AS (
    SELECT 'retail_data1', (SELECT count(*) FROM retail_data1), count(*)
    FROM (SELECT DISTINCT * EXCLUDE (row_no, received_at) FROM retail_data1)
    UNION ALL
    SELECT 'retail_data2', (SELECT count(*) FROM retail_data2), count(*)
    FROM (SELECT DISTINCT * EXCLUDE (row_no, received_at) FROM retail_data2)
    UNION ALL
    SELECT 'product_details', (SELECT count(*) FROM product_details), count(*)
    FROM (SELECT DISTINCT * FROM product_details)
)
SELECT table_name, total_rows, count(DISTINCT column_name)::INT AS total_columns,
       count(*) - count(cell) AS null_cells, total_rows - distinct_rows AS duplicate_rows
FROM sizes JOIN input_cells USING (table_name) GROUP BY ALL
