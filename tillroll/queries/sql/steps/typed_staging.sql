-- The all-text upload with its numeric columns converted.
SELECT * REPLACE (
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
FROM retail_staging
