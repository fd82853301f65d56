-- The kept rows with filled prices, standard labels, parsed dates and masked personal data.
-- uses: kept_rows, price_candidates, spellings, moments
SELECT transaction_id, customer_id, product_id,
       (SELECT as_name FROM spellings WHERE raw = k.product_name) AS product_name,
       filled AS price, quantity, moment AS transaction_date,
       (SELECT as_label FROM spellings WHERE raw = k.city) AS city,
       (SELECT as_category FROM spellings WHERE raw = k.category) AS category,
       (SELECT as_label FROM spellings WHERE raw = k.payment_method) AS payment_method,
       discount,
       (SELECT as_label FROM spellings WHERE raw = k.payment_status) AS payment_status,
       order_note,
       coalesce(left(sha256(customer_name || '_test-salt'), 16), 'MASKED_NULL')
           AS customer_name_masked,
       coalesce(left(sha256(email || '_test-salt'), 16), 'MASKED_NULL') AS email_masked,
       coalesce(left(sha256(phone || '_test-salt'), 16), 'MASKED_NULL') AS phone_masked,
       received_at
FROM kept_rows k
JOIN price_candidates USING (feed, row_no)
LEFT JOIN moments USING (transaction_date)
