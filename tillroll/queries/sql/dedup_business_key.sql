-- uses: feed_rows
SELECT feed, row_no, transaction_id, customer_id, product_id, transaction_date, quantity, price,
       count(*) OVER sale AS copies
FROM feed_rows
WINDOW sale AS (PARTITION BY customer_id, product_id, transaction_date, quantity, price)
QUALIFY row_number() OVER (sale ORDER BY feed, row_no) = 1
