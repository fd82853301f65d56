-- uses: feed_rows, spellings
SELECT feed, row_no, as_name AS product_name
FROM feed_rows r LEFT JOIN spellings ON raw = r.product_name
