-- uses: feed_rows, spellings
SELECT feed, row_no,
       (SELECT as_category FROM spellings WHERE raw = r.category) AS category,
       (SELECT as_label FROM spellings WHERE raw = r.city) AS city,
       (SELECT as_label FROM spellings WHERE raw = r.payment_method) AS payment_method,
       (SELECT as_label FROM spellings WHERE raw = r.payment_status) AS payment_status
FROM feed_rows r
