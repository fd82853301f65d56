-- uses: kept_rows
SELECT feed, row_no, transaction_id, customer_id, customer_name, product_id, product_name, price,
       quantity, transaction_date, city, category, payment_method, discount, email, phone,
       payment_status, order_note, received_at
FROM kept_rows
