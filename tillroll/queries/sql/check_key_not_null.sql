WITH ids AS (
    SELECT 'retail_data1' AS table_name, row_no, transaction_id IS NULL AS missing FROM retail_data1
    UNION ALL
    SELECT 'retail_data2', row_no, transaction_id IS NULL FROM retail_data2
    UNION ALL
    SELECT 'retail_staging', row_no, regexp_full_match(coalesce(transaction_id, ''), '[\s\v]*')
    FROM retail_staging
)
SELECT table_name, count(*) AS total_rows, count(*) FILTER (missing) AS missing_keys,
       min(row_no) FILTER (missing) AS first_missing_row, missing_keys = 0 AS passed
FROM ids GROUP BY table_name
