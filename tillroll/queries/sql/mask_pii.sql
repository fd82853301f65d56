-- uses: feed_rows
SELECT feed, row_no, transaction_id,
       coalesce(left(sha256(customer_name || '_test-salt'), 16), 'MASKED_NULL')
           AS customer_name_masked,
       coalesce(left(sha256(email || '_test-salt'), 16), 'MASKED_NULL') AS email_masked,
       coalesce(left(sha256(phone || '_test-salt'), 16), 'MASKED_NULL') AS phone_masked
FROM feed_rows
