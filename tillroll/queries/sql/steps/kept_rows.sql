-- The first row with a positive quantity of each transaction.
-- uses: feed_rows
SELECT * FROM feed_rows
WHERE quantity > 0
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY feed, row_no) = 1
