SELECT workbook_id, file_name,
       first_value(workbook_id) OVER (same_bytes ORDER BY received_at, workbook_id) AS original_id,
       count(*) OVER same_bytes AS copies
FROM retail_workbooks
WINDOW same_bytes AS (PARTITION BY content)
QUALIFY workbook_id != original_id
