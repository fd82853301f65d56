-- Every data cell of the feeds and the catalogue, as text.
SELECT 'retail_data1' AS table_name, * FROM (
    SELECT COLUMNS(* EXCLUDE (row_no, received_at))::VARCHAR FROM retail_data1
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'retail_data2', * FROM (
    SELECT COLUMNS(* EXCLUDE (row_no, received_at))::VARCHAR FROM retail_data2
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'product_details', * FROM (
    SELECT COLUMNS(*)::VARCHAR FROM product_details
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
