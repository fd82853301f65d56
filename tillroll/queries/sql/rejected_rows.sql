-- uses: feed_rows, kept_rows
SELECT r.feed, r.row_no, transaction_id,
       CASE WHEN r.quantity > 0 THEN 'duplicate' ELSE 'invalid_quantity' END AS reason,
       k.feed AS kept_feed, k.row_no AS kept_row_no
FROM (SELECT * FROM feed_rows ANTI JOIN kept_rows USING (feed, row_no)) r
LEFT JOIN kept_rows k USING (transaction_id)
