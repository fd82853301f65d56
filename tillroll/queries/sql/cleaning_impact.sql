-- uses: feed_rows, kept_rows, price_candidates
WITH priced AS (SELECT * FROM feed_rows JOIN price_candidates USING (feed, row_no)),
stages (step_no, step, transaction_id, net) AS (
    SELECT 1, 'loaded', transaction_id, own::DECIMAL(20, 4) * quantity - discount FROM priced
    UNION ALL
    SELECT 2, 'prices_filled', transaction_id, filled::DECIMAL(20, 4) * quantity - discount
    FROM priced
    UNION ALL
    SELECT 3, 'invalid_removed', transaction_id, filled::DECIMAL(20, 4) * quantity - discount
    FROM priced WHERE quantity > 0
    UNION ALL
    SELECT 4, 'duplicates_removed', transaction_id, filled::DECIMAL(20, 4) * quantity - discount
    FROM priced SEMI JOIN kept_rows USING (feed, row_no)
)
SELECT step_no, step, count(*) AS row_count, count(DISTINCT transaction_id) AS transactions,
       sum(greatest(net, 0))::DOUBLE AS revenue, revenue / transactions AS average_order_value
FROM stages GROUP BY step_no, step
