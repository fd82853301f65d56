-- uses: feed_rows
SELECT min([feed, row_no])[1]::INT AS feed, min([feed, row_no])[2] AS row_no,
       transaction_id, customer_id, customer_name, product_id, product_name, price,
       quantity, transaction_date, city, category, payment_method, discount, email, phone,
       payment_status, order_note, count(*) AS copies
FROM feed_rows GROUP BY ALL
