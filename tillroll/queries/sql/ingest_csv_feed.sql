WITH split AS (
    SELECT line_no, file_name,
           CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*)){15}')
                THEN list_transform(
                    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                    lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''))
           END AS fields,
           fields IS NOT DISTINCT FROM [
               'transaction_id', 'customer_id', 'customer_name', 'product_id', 'product_name',
               'price', 'quantity', 'transaction_date', 'city', 'category', 'payment_method',
               'discount', 'email', 'phone', 'payment_status'] AS is_header
    FROM retail_csv_lines
),
named AS (
    SELECT line_no, fields[1] AS transaction_id, fields[2] AS customer_id,
           fields[3] AS customer_name, fields[4] AS product_id, fields[5] AS product_name,
           fields[6] AS price, fields[7] AS quantity, fields[8] AS transaction_date,
           fields[9] AS city, fields[10] AS category, fields[11] AS payment_method,
           fields[12] AS discount, fields[13] AS email, fields[14] AS phone,
           fields[15] AS payment_status
    FROM split WHERE NOT is_header
),
typed AS (SELECT * REPLACE (
    CASE WHEN regexp_full_match(transaction_id, '[\s\v]*[+-]?[0-9]+[\s\v]*')
         THEN TRY_CAST(transaction_id AS BIGINT) END AS transaction_id,
    CASE WHEN regexp_full_match(customer_id, '[\s\v]*[+-]?[0-9]+[\s\v]*')
         THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(product_id, '[\s\v]*[+-]?[0-9]+[\s\v]*')
         THEN TRY_CAST(product_id AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(quantity, '[\s\v]*[+-]?[0-9]+[\s\v]*')
         THEN TRY_CAST(quantity AS BIGINT) END AS quantity,
    CASE WHEN regexp_full_match(price, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
         THEN TRY_CAST(price AS DECIMAL(14, 4)) END AS price,
    CASE WHEN regexp_full_match(discount, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
         THEN TRY_CAST(discount AS DECIMAL(14, 4)) END AS discount)
    FROM named
)
SELECT line_no, file_name,
       CASE WHEN fields IS NULL THEN 'malformed' WHEN is_header THEN 'header'
            WHEN transaction_id IS NULL THEN 'no_id' ELSE 'accepted' END AS line_status,
       typed.* EXCLUDE line_no
FROM split LEFT JOIN typed USING (line_no)
